-- Distinct foods and mean serving size per market country and release.
WITH x AS (
  SELECT DISTINCT release_date, k, market_country, serving_size
  FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1), ''), '0') AS INTEGER) END AS k FROM branded_food) WHERE k IS NOT NULL
)
SELECT release_date, market_country, count(DISTINCT k) AS foods, avg(serving_size) AS avg_serving_size
FROM x GROUP BY release_date, market_country
