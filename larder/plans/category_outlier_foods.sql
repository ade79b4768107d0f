-- Foods of the latest release with a robust z-score above 3.5 in their nutrient and category.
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
  SELECT m.fdc_id, n.name, n.unit_name, m.amount, c.branded_food_category
  FROM food_nutrient m JOIN nutrient n ON CAST(m.nutrient_id AS DOUBLE) = n.nutrient_nbr
  JOIN catalog c ON m.fdc_id = c.fdc_id
  WHERE m.release_date = (SELECT d FROM rel) AND NOT coalesce((n.unit_name IN ('G', 'MG') AND isnan(m.amount)) OR m.amount >= CASE n.unit_name WHEN 'G' THEN 100 WHEN 'MG' THEN 100000 END, FALSE)
),
u AS (SELECT * FROM joined WHERE (amount IS NOT NULL AND NOT isnan(amount))),
med AS (
  SELECT name, unit_name, branded_food_category, quantile_cont(amount, 0.5) AS median FROM u
  GROUP BY name, unit_name, branded_food_category
), dev AS (
  SELECT u.name, u.unit_name, u.branded_food_category, u.fdc_id, u.amount, med.median,
         abs(u.amount - med.median) AS d
  FROM u JOIN med ON u.name IS NOT DISTINCT FROM med.name AND u.unit_name IS NOT DISTINCT FROM med.unit_name
                 AND u.branded_food_category IS NOT DISTINCT FROM med.branded_food_category
), mad AS (
  SELECT name, unit_name, branded_food_category, quantile_cont(d, 0.5) AS mad FROM dev
  GROUP BY name, unit_name, branded_food_category
)
SELECT DISTINCT dev.name, dev.unit_name, dev.branded_food_category, dev.fdc_id, dev.amount, dev.median, mad.mad,
       0.6745 * dev.d / mad.mad AS score
FROM dev JOIN mad ON dev.name IS NOT DISTINCT FROM mad.name AND dev.unit_name IS NOT DISTINCT FROM mad.unit_name
                 AND dev.branded_food_category IS NOT DISTINCT FROM mad.branded_food_category
WHERE mad.mad > 0 AND 0.6745 * dev.d / mad.mad > 3.5
