-- Foods added, removed or changed in each release against the release before it.
WITH k AS (SELECT * FROM (SELECT CASE WHEN regexp_full_match(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1), ''), '0') AS INTEGER) END AS k, data_type, description, food_category_id, publication_date, release_date FROM food) WHERE k IS NOT NULL),
st AS (
  SELECT k, release_date, string_agg(DISTINCT t, chr(2) ORDER BY t) AS s
  FROM (SELECT k, release_date, coalesce('v' || data_type, 'N') || chr(1) || coalesce('v' || description, 'N') || chr(1) || coalesce('v' || CAST(food_category_id AS VARCHAR), 'N') || chr(1) || coalesce('v' || publication_date, 'N') AS t FROM k) GROUP BY k, release_date
), r AS (
  SELECT release_date, row_number() OVER (ORDER BY release_date) AS idx FROM (SELECT DISTINCT release_date FROM food)
), cur AS (SELECT st.*, r.idx FROM st JOIN r ON st.release_date = r.release_date),
paired AS (
  SELECT coalesce(c.idx, p.idx + 1) AS idx, coalesce(c.k, p.k) AS fdc_id,
         CASE WHEN p.k IS NULL THEN 'added' WHEN c.k IS NULL THEN 'removed' WHEN c.s <> p.s THEN 'changed' END AS change
  FROM cur c FULL JOIN cur p ON c.k = p.k AND c.idx = p.idx + 1
)
SELECT r.release_date, paired.fdc_id, paired.change
FROM paired JOIN r ON r.idx = paired.idx
WHERE paired.idx >= 2 AND paired.change IS NOT NULL
