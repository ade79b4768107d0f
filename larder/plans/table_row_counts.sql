-- Rows per dump table and release; undated tables report a NULL release.
SELECT 'food_nutrient' AS table_name, release_date, count(*) AS row_count FROM food_nutrient GROUP BY release_date
UNION ALL SELECT 'food', release_date, count(*) FROM food GROUP BY release_date
UNION ALL SELECT 'branded_food', release_date, count(*) FROM branded_food GROUP BY release_date
UNION ALL SELECT 'nutrient', CAST(NULL AS DATE), count(*) FROM nutrient
UNION ALL SELECT 'food_category', CAST(NULL AS DATE), count(*) FROM food_category
