-- Matched measurements dropped by the unit limits, all releases.
SELECT m.id, m.fdc_id, m.nutrient_id, m.amount, n.unit_name, m.release_date
FROM food_nutrient m JOIN nutrient n ON CAST(m.nutrient_id AS DOUBLE) = n.nutrient_nbr
WHERE NOT (NOT coalesce((n.unit_name IN ('G', 'MG') AND isnan(m.amount)) OR m.amount >= CASE n.unit_name WHEN 'G' THEN 100 WHEN 'MG' THEN 100000 END, FALSE))
