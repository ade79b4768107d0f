-- Nutrients held by one serving of each branded food, per release.
WITH brands AS (
  SELECT release_date, CASE WHEN regexp_full_match(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1), ''), '0') AS INTEGER) END AS k, serving_size, serving_size_unit
  FROM branded_food
)
SELECT DISTINCT m.release_date, m.fdc_id, m.id, n.name, n.unit_name, b.serving_size, b.serving_size_unit,
       m.amount * b.serving_size / 100 AS per_serving
FROM food_nutrient m JOIN nutrient n ON CAST(m.nutrient_id AS DOUBLE) = n.nutrient_nbr
JOIN brands b ON b.release_date = m.release_date AND b.k = m.fdc_id
WHERE NOT coalesce((n.unit_name IN ('G', 'MG') AND isnan(m.amount)) OR m.amount >= CASE n.unit_name WHEN 'G' THEN 100 WHEN 'MG' THEN 100000 END, FALSE)
