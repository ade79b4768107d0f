-- Plausible matched measurements of the latest release numbered by amount, largest (NaN) first.
SELECT row_number() OVER (ORDER BY m.amount DESC NULLS LAST, m.id ASC, m.fdc_id ASC, n.name ASC NULLS LAST,
                          n.unit_name ASC NULLS LAST) - 1 AS position,
       m.id, m.fdc_id, n.name, m.amount, n.unit_name
FROM food_nutrient m JOIN nutrient n ON CAST(m.nutrient_id AS DOUBLE) = n.nutrient_nbr
WHERE m.release_date = (SELECT max(release_date) FROM food_nutrient) AND NOT coalesce((n.unit_name IN ('G', 'MG') AND isnan(m.amount)) OR m.amount >= CASE n.unit_name WHEN 'G' THEN 100 WHEN 'MG' THEN 100000 END, FALSE)
