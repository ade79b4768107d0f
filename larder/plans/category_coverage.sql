-- Brand-listed foods per release and category, and how many have any measurement.
WITH b AS (
  SELECT DISTINCT release_date, k, branded_food_category
  FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1), ''), '0') AS INTEGER) END AS k FROM branded_food) WHERE k IS NOT NULL
), m AS (SELECT DISTINCT release_date, fdc_id FROM food_nutrient)
SELECT b.release_date, b.branded_food_category, count(DISTINCT b.k) AS foods,
       count(DISTINCT CASE WHEN m.fdc_id IS NOT NULL THEN b.k END) AS measured
FROM b LEFT JOIN m ON b.release_date = m.release_date AND b.k = m.fdc_id
GROUP BY b.release_date, b.branded_food_category
