-- Days from 2022-04-25 to 2022-04-30 on which a release exists, with archive and folder names.
WITH days AS (
  SELECT CAST(d AS DATE) AS release_date
  FROM generate_series(TIMESTAMP '2022-04-25', TIMESTAMP '2022-04-30', INTERVAL 1 DAY) AS t(d)
)
SELECT release_date, '***_' || strftime(release_date, '%Y-%m-%d') || '.zip' AS archive_name,
       '***_Central_csv_' || strftime(release_date, '%Y-%m-%d') AS folder_name
FROM days WHERE release_date IN (SELECT release_date FROM food_nutrient)
