-- Share of measured foods per release reporting a usable amount of each nutrient.
WITH totals AS (SELECT release_date, count(DISTINCT fdc_id) AS foods_total FROM food_nutrient GROUP BY release_date),
per AS (
  SELECT m.release_date, n.name, n.unit_name,
         count(DISTINCT m.fdc_id) FILTER (WHERE (m.amount IS NOT NULL AND NOT isnan(m.amount))) AS foods_with
  FROM food_nutrient m JOIN nutrient n ON CAST(m.nutrient_id AS DOUBLE) = n.nutrient_nbr
  GROUP BY m.release_date, n.name, n.unit_name
)
SELECT p.release_date, p.name, p.unit_name, p.foods_with, t.foods_total,
       CAST(p.foods_with AS DOUBLE) / t.foods_total AS share
FROM per p JOIN totals t ON p.release_date = t.release_date
