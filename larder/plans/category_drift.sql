-- Branded foods whose trimmed category changed between consecutive releases.
WITH st AS (
  SELECT k, release_date, min(cat) AS cat
  FROM (SELECT CASE WHEN regexp_full_match(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1), ''), '0') AS INTEGER) END AS k, release_date, regexp_replace(branded_food_category, '^\s+|\s+$', '', 'g') AS cat FROM branded_food)
  WHERE k IS NOT NULL GROUP BY k, release_date
), r AS (
  SELECT release_date, row_number() OVER (ORDER BY release_date) AS idx
  FROM (SELECT DISTINCT release_date FROM branded_food)
), cur AS (SELECT st.*, r.idx FROM st JOIN r ON st.release_date = r.release_date)
SELECT c.k AS fdc_id, c.release_date, p.cat AS old_category, c.cat AS new_category
FROM cur c JOIN cur p ON c.k = p.k AND c.idx = p.idx + 1
WHERE c.cat IS DISTINCT FROM p.cat
