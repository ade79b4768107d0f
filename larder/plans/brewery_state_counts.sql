-- Breweries per state, header lines skipped.
WITH s AS (
  SELECT regexp_replace(rpad(substring(string_split(text, ',')[4], 1, 100), 100, ' '), '^\s+|\s+$', '', 'g') AS st FROM brewery_line WHERE line_no > 1
)
SELECT CASE WHEN st <> '' THEN st END AS state, count(*) AS breweries
FROM s GROUP BY CASE WHEN st <> '' THEN st END
