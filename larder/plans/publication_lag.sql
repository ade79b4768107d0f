-- Parsed publication dates and days between publication and release.
WITH d AS (SELECT DISTINCT release_date, fdc_id, publication_date FROM food),
p AS (
  SELECT *, CASE
      WHEN regexp_full_match(regexp_replace(publication_date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}')
        THEN CAST(try_strptime(regexp_replace(publication_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(regexp_replace(publication_date, '^\s+|\s+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4}')
        THEN CAST(try_strptime(regexp_replace(publication_date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') AS DATE)
    END AS pub_date
  FROM d
)
SELECT release_date, fdc_id, publication_date, pub_date, CAST(release_date - pub_date AS INTEGER) AS lag_days FROM p
