-- Products (barcodes) whose ingredient words differ from those of the last release that lists any.
WITH t AS (
  SELECT DISTINCT regexp_replace(trim(gtin_upc), '^0+', '') AS barcode, release_date,
         lower(unnest(regexp_split_to_array(ingredients, '[^\p{L}\p{Nd}]+'))) AS word
  FROM branded_food
), s AS (
  SELECT barcode, release_date, list_sort(list(word)) AS words
  FROM t WHERE word <> '' AND barcode <> '' GROUP BY ALL
), p AS (
  SELECT *, lag(release_date) OVER w AS previous_release, lag(words) OVER w AS earlier
  FROM s WINDOW w AS (PARTITION BY barcode ORDER BY release_date)
)
SELECT barcode, release_date, previous_release,
       list_filter(words, lambda x: NOT list_contains(earlier, x)) AS added,
       list_filter(earlier, lambda x: NOT list_contains(words, x)) AS removed
FROM p WHERE words <> earlier
