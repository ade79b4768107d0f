-- Distinct foods and categories per normalised brand owner and release.
WITH b AS (SELECT release_date, CASE WHEN regexp_full_match(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1), ''), '0') AS INTEGER) END AS k, brand_owner, branded_food_category FROM branded_food)
SELECT release_date, regexp_replace(lower(regexp_replace(brand_owner, '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g') AS owner_key, count(DISTINCT k) AS foods,
       count(DISTINCT regexp_replace(lower(regexp_replace(branded_food_category, '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g')) AS categories
FROM b WHERE k IS NOT NULL GROUP BY release_date, regexp_replace(lower(regexp_replace(brand_owner, '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g')
