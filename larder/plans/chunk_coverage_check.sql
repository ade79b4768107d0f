-- Per fetched chunk: ids in range, requested, usable, repeated and outside.
WITH fetches AS (SELECT *, CASE WHEN status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
            AND json_type(payload, '$.fdc_id') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(json_extract(payload, '$.fdc_id') AS INTEGER) END AS fid FROM api_payload),
per AS (
  SELECT chunk_start, chunk_end, fdc_id, count(*) AS asks, bool_or(fid IS NOT NULL) AS usable
  FROM fetches GROUP BY chunk_start, chunk_end, fdc_id
)
SELECT chunk_start, chunk_end, chunk_end - chunk_start + 1 AS ids_in_range, count(*) AS ids_requested,
       count(*) FILTER (WHERE usable) AS ids_usable, count(*) FILTER (WHERE asks > 1) AS ids_repeated,
       CAST(sum(CASE WHEN fdc_id NOT BETWEEN chunk_start AND chunk_end THEN asks ELSE 0 END) AS BIGINT) AS ids_outside
FROM per GROUP BY chunk_start, chunk_end
