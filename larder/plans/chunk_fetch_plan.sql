-- Chunks of 25 ids with foods of the latest release that have no usable API record.
WITH listed AS (
  SELECT DISTINCT CAST(CASE WHEN regexp_full_match(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1), ''), '0') AS INTEGER) END AS BIGINT) AS id
  FROM food WHERE release_date = (SELECT max(release_date) FROM food)
), span AS (SELECT min(id) AS lo, max(id) AS hi FROM listed),
fetches AS (
  SELECT fdc_id AS id, CASE WHEN status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
            AND json_type(payload, '$.fdc_id') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(json_extract(payload, '$.fdc_id') AS INTEGER) END IS NOT NULL AS usable
  FROM api_payload
), missing AS (
  SELECT id, id NOT IN (SELECT id FROM fetches WHERE usable AND id IS NOT NULL) AS absent FROM listed WHERE id IS NOT NULL
), chunks AS (
  SELECT lo + (id - lo) // 25 * 25 AS chunk_start, count(*) AS listed, count(*) FILTER (WHERE absent) AS missing
  FROM missing, span GROUP BY ALL
)
SELECT chunk_start, least(chunk_start + 24, hi) AS chunk_end,
       'FDCID_' || chunk_start || '_' || least(chunk_start + 24, hi) AS label, listed, missing,
       NOT EXISTS (SELECT 1 FROM fetches f WHERE f.id BETWEEN chunk_start AND least(chunk_start + 24, hi)) AS never_asked
FROM chunks, span WHERE missing > 0
