-- API food records against the latest dump release.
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
), api AS (
  SELECT fid, json_extract_string(payload, '$.brandOwner') AS o, json_extract_string(payload, '$.brandedFoodCategory') AS c FROM kept
), dump AS (
  SELECT * FROM (
    SELECT k, brand_owner AS o, branded_food_category AS c,
           row_number() OVER (PARTITION BY k ORDER BY brand_owner ASC NULLS LAST, branded_food_category ASC NULLS LAST) AS rn
    FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1), ''), '0') AS INTEGER) END AS k FROM branded_food WHERE release_date = (SELECT max(release_date) FROM branded_food))
    WHERE k IS NOT NULL
  ) WHERE rn = 1
)
SELECT coalesce(a.fid, d.k) AS fdc_id,
       CASE WHEN a.fid IS NOT NULL AND d.k IS NOT NULL THEN 'both' WHEN a.fid IS NOT NULL THEN 'api_only'
            ELSE 'dump_only' END AS status,
       CASE WHEN a.fid IS NOT NULL AND d.k IS NOT NULL
            THEN lower(regexp_replace(a.o, '^\s+|\s+$', '', 'g')) IS DISTINCT FROM lower(regexp_replace(d.o, '^\s+|\s+$', '', 'g')) END AS owner_differs,
       CASE WHEN a.fid IS NOT NULL AND d.k IS NOT NULL
            THEN lower(regexp_replace(a.c, '^\s+|\s+$', '', 'g')) IS DISTINCT FROM lower(regexp_replace(d.c, '^\s+|\s+$', '', 'g')) END AS category_differs
FROM api a FULL JOIN dump d ON a.fid = d.k
