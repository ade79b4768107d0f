-- Exact median, range and spread per nutrient, unit and category of the latest release.
WITH rel AS (SELECT (SELECT max(release_date) FROM food_nutrient) AS d),
food_k AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1), ''), '0') AS INTEGER) END AS k FROM food WHERE release_date = (SELECT d FROM rel)
), brand_k AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1), ''), '0') AS INTEGER) END AS k, branded_food_category FROM branded_food WHERE release_date = (SELECT d FROM rel)
), catalog AS (
  SELECT f.k AS fdc_id, b.branded_food_category
  FROM (SELECT k FROM food_k WHERE k IS NOT NULL) f
  FULL JOIN (SELECT * FROM brand_k WHERE k IS NOT NULL) b ON f.k = b.k
), joined AS (
  SELECT n.name, n.unit_name, m.amount, c.branded_food_category
  FROM food_nutrient m JOIN nutrient n ON CAST(m.nutrient_id AS DOUBLE) = n.nutrient_nbr
  JOIN catalog c ON m.fdc_id = c.fdc_id
  WHERE m.release_date = (SELECT d FROM rel) AND NOT coalesce((n.unit_name IN ('G', 'MG') AND isnan(m.amount)) OR m.amount >= CASE n.unit_name WHEN 'G' THEN 100 WHEN 'MG' THEN 100000 END, FALSE)
)
SELECT name, unit_name, branded_food_category,
       count(*) FILTER (WHERE (amount IS NOT NULL AND NOT isnan(amount))) AS n,
       quantile_cont(amount, 0.5) FILTER (WHERE (amount IS NOT NULL AND NOT isnan(amount))) AS median,
       min(amount) FILTER (WHERE (amount IS NOT NULL AND NOT isnan(amount))) AS min,
       max(amount) FILTER (WHERE (amount IS NOT NULL AND NOT isnan(amount))) AS max,
       CASE WHEN count(*) FILTER (WHERE (amount IS NOT NULL AND NOT isnan(amount))) >= 2 THEN stddev_samp(amount) FILTER (WHERE (amount IS NOT NULL AND NOT isnan(amount))) END AS stddev
FROM joined GROUP BY name, unit_name, branded_food_category
