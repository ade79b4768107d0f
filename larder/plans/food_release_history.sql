-- One row per unbroken run of releases in which a food's attributes stay the same.
WITH k AS (SELECT * FROM (SELECT CASE WHEN regexp_full_match(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1), ''), '0') AS INTEGER) END AS k, data_type, description, food_category_id, publication_date, release_date FROM food) WHERE k IS NOT NULL),
v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, release_date ORDER BY data_type ASC NULLS LAST, description ASC NULLS LAST, food_category_id ASC NULLS LAST, publication_date ASC NULLS LAST) AS rn FROM k)
  WHERE rn = 1
), r AS (
  SELECT release_date, row_number() OVER (ORDER BY release_date) AS idx FROM (SELECT DISTINCT release_date FROM food)
), vi AS (SELECT v.*, r.idx FROM v JOIN r ON v.release_date = r.release_date),
s AS (
  SELECT *, CASE WHEN lag(idx) OVER w = idx - 1
                  AND lag(data_type) OVER w IS NOT DISTINCT FROM data_type
                  AND lag(description) OVER w IS NOT DISTINCT FROM description
                  AND lag(food_category_id) OVER w IS NOT DISTINCT FROM food_category_id
                  AND lag(publication_date) OVER w IS NOT DISTINCT FROM publication_date
             THEN 0 ELSE 1 END AS new_run
  FROM vi WINDOW w AS (PARTITION BY k ORDER BY idx)
), g AS (SELECT *, sum(new_run) OVER (PARTITION BY k ORDER BY idx ROWS UNBOUNDED PRECEDING) AS run FROM s)
SELECT k AS fdc_id, min(release_date) AS valid_from, max(release_date) AS valid_to, any_value(data_type) AS data_type,
       any_value(description) AS description, any_value(food_category_id) AS food_category_id,
       any_value(publication_date) AS publication_date
FROM g GROUP BY k, run
