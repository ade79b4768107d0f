-- Rows landed per dated table and release.
SELECT 'food_nutrient' AS table_name, release_date, count(*) AS row_count FROM food_nutrient GROUP BY release_date
UNION ALL SELECT 'food', release_date, count(*) FROM food GROUP BY release_date
UNION ALL SELECT 'branded_food', release_date, count(*) FROM branded_food GROUP BY release_date
