-- Every matched measurement with its keep flag under the unit limits.
SELECT m.id, m.fdc_id, m.release_date, n.unit_name, m.amount, NOT coalesce((n.unit_name IN ('G', 'MG') AND isnan(m.amount)) OR m.amount >= CASE n.unit_name WHEN 'G' THEN 100 WHEN 'MG' THEN 100000 END, FALSE) AS keep_row
FROM food_nutrient m JOIN nutrient n ON CAST(m.nutrient_id AS DOUBLE) = n.nutrient_nbr
