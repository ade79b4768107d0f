-- Nutrient profile of every release: per release, nutrient name and branded category.
WITH food_k AS (
  SELECT release_date, CASE WHEN regexp_full_match(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1), ''), '0') AS INTEGER) END AS k FROM food
), brand_k AS (
  SELECT release_date, CASE WHEN regexp_full_match(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1), ''), '0') AS INTEGER) END AS k, branded_food_category FROM branded_food
), catalog AS (
  SELECT f.release_date, f.k AS fdc_id, b.branded_food_category
  FROM (SELECT * FROM food_k WHERE k IS NOT NULL) f
  FULL JOIN (SELECT * FROM brand_k WHERE k IS NOT NULL) b ON f.release_date = b.release_date AND f.k = b.k
), joined AS (
  SELECT m.release_date, n.name, m.amount, c.branded_food_category
  FROM food_nutrient m JOIN nutrient n ON CAST(m.nutrient_id AS DOUBLE) = n.nutrient_nbr
  JOIN catalog c ON m.release_date = c.release_date AND m.fdc_id = c.fdc_id
  WHERE NOT coalesce((n.unit_name IN ('G', 'MG') AND isnan(m.amount)) OR m.amount >= CASE n.unit_name WHEN 'G' THEN 100 WHEN 'MG' THEN 100000 END, FALSE)
), profile AS (
  SELECT release_date, name, branded_food_category, count(*) AS sample_size, avg(amount) AS avg_amount
  FROM joined GROUP BY release_date, name, branded_food_category
)
SELECT p.release_date, p.name, p.branded_food_category, p.sample_size, p.avg_amount, n.unit_name
FROM profile p JOIN nutrient n ON p.name = n.name
