-- Fetches per status: requests, distinct ids, bodies present, bodies that are not JSON objects.
SELECT status, count(*) AS requests, count(DISTINCT fdc_id) AS distinct_ids, count(payload) AS with_body,
       count(*) FILTER (WHERE payload IS NOT NULL
                        AND NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, FALSE))
         AS bad_body
FROM api_payload GROUP BY status
