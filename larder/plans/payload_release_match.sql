-- Usable API records beside the newest release of their food up to the day of the fetch.
WITH fetches AS (
  SELECT request_id, fetched_at, CAST(fetched_at AS DATE) AS day, CASE WHEN status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
            AND json_type(payload, '$.fdc_id') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(json_extract(payload, '$.fdc_id') AS INTEGER) END AS fid,
       json_extract_string(payload, '$.brandOwner') AS o, json_extract_string(payload, '$.brandedFoodCategory') AS c FROM api_payload
), keyed AS (
  SELECT *, regexp_replace(fdc_id, '^\s+|\s+$', '', 'g') AS t FROM branded_food
), dump AS (
  SELECT CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_extract(t, '^([+-]?)', 1)
           || coalesce(nullif(regexp_extract(t, '^[+-]?(\d*)', 1), ''), '0') AS INTEGER) END AS k,
         release_date, fdc_id, brand_owner AS o, branded_food_category AS c FROM keyed
), ranked AS (
  SELECT f.request_id, f.fid, f.fetched_at, f.day, d.release_date, f.o AS fo, f.c AS fc, d.o, d.c,
         row_number() OVER (PARTITION BY f.request_id ORDER BY d.release_date DESC NULLS LAST, d.fdc_id) AS rn
  FROM fetches f LEFT JOIN dump d ON f.fid = d.k AND d.release_date <= f.day WHERE f.fid IS NOT NULL
)
SELECT request_id, fid AS fdc_id, fetched_at, release_date, CAST(day - release_date AS INTEGER) AS age_days,
       CASE WHEN release_date IS NOT NULL
            THEN lower(regexp_replace(fo, '^\s+|\s+$', '', 'g')) IS DISTINCT FROM lower(regexp_replace(o, '^\s+|\s+$', '', 'g')) END AS owner_differs,
       CASE WHEN release_date IS NOT NULL
            THEN lower(regexp_replace(fc, '^\s+|\s+$', '', 'g')) IS DISTINCT FROM lower(regexp_replace(c, '^\s+|\s+$', '', 'g')) END AS category_differs
FROM ranked WHERE rn = 1
