-- Branded foods per release whose ingredients exceed 2048 characters.
SELECT fdc_id, release_date, CAST(max(length(ingredients)) AS INTEGER) AS n_chars
FROM branded_food WHERE length(ingredients) > 2048 GROUP BY fdc_id, release_date
