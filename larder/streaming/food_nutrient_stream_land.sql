-- The landed stream holds each distinct measurement row once.
SELECT DISTINCT id, fdc_id, nutrient_id, amount, data_points, derivation_id, min, max, median, footnote,
       release_date
FROM food_nutrient
