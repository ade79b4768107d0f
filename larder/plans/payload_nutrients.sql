-- Nutrient elements of each food's latest usable API record.
WITH fetches AS (
  SELECT *, CASE WHEN status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
            AND json_type(payload, '$.fdc_id') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(json_extract(payload, '$.fdc_id') AS INTEGER) END AS fid FROM api_payload
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fid ORDER BY fetched_at DESC, request_id DESC) AS rn
  FROM fetches WHERE fid IS NOT NULL
), kept AS (
  SELECT fid, payload FROM ranked
  WHERE rn = 1 AND coalesce(length(json_extract_string(payload, '$.ingredients')) <= 2048, TRUE)
),
elements AS (
  SELECT fid, unnest(json_extract(payload, '$.nutrients[*]')) AS e FROM kept
  WHERE json_type(payload, '$.nutrients') = 'ARRAY'
)
SELECT fid AS fdc_id, json_extract_string(e, '$.name') AS name, CASE WHEN json_type(e, '$.nutrient_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(e, '$.nutrient_id') AS INTEGER) END AS nutrient_id,
       json_extract_string(e, '$.nutrient_number') AS nutrient_number, CASE WHEN json_type(e, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(e, '$.amount') AS DOUBLE) END AS amount,
       json_extract_string(e, '$.unitName') AS unitName
FROM elements
