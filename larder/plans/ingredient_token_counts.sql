-- Ingredient words of the latest release: foods listing each and total occurrences.
WITH r AS (
  SELECT DISTINCT fdc_id, ingredients FROM branded_food
  WHERE release_date = (SELECT max(release_date) FROM branded_food)
), t AS (SELECT fdc_id, lower(unnest(regexp_split_to_array(ingredients, '[^\p{L}\p{Nd}]+'))) AS token FROM r)
SELECT token, count(DISTINCT fdc_id) AS foods, count(*) AS occurrences
FROM t WHERE token <> '' GROUP BY token
