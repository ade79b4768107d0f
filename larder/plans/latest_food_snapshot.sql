-- Each valid food from its latest release, with first and last release.
WITH k AS (SELECT * FROM (SELECT CASE WHEN regexp_full_match(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1), ''), '0') AS INTEGER) END AS k, data_type, description, food_category_id, publication_date, release_date FROM food) WHERE k IS NOT NULL),
span AS (SELECT k, min(release_date) AS first_release, max(release_date) AS last_release FROM k GROUP BY k),
pick AS (
  SELECT k.*, row_number() OVER (PARTITION BY k.k ORDER BY data_type ASC NULLS LAST, description ASC NULLS LAST, food_category_id ASC NULLS LAST, publication_date ASC NULLS LAST) AS rn
  FROM k JOIN span s ON k.k = s.k AND k.release_date = s.last_release
)
SELECT p.k AS fdc_id, p.data_type, p.description, p.food_category_id, p.publication_date, s.first_release, s.last_release
FROM pick p JOIN span s ON p.k = s.k WHERE p.rn = 1
