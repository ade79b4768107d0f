-- Fetches per UTC hour and status.
SELECT date_trunc('hour', timezone('UTC', fetched_at)) AS window_start, status, count(*) AS requests,
       count(DISTINCT fdc_id) AS distinct_ids
FROM api_payload GROUP BY 1, 2
