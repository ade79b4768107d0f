-- Per nutrient row, foods of the latest release ranked by amount; ranks up to 5 with ties kept.
WITH rows AS (
  SELECT DISTINCT n.id AS nutrient_id, m.fdc_id, m.amount
  FROM food_nutrient m JOIN nutrient n ON CAST(m.nutrient_id AS DOUBLE) = n.nutrient_nbr
  WHERE m.release_date = (SELECT max(release_date) FROM food_nutrient) AND NOT coalesce((n.unit_name IN ('G', 'MG') AND isnan(m.amount)) OR m.amount >= CASE n.unit_name WHEN 'G' THEN 100 WHEN 'MG' THEN 100000 END, FALSE) AND (m.amount IS NOT NULL AND NOT isnan(m.amount))
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY nutrient_id ORDER BY amount DESC) AS rnk FROM rows
)
SELECT r.nutrient_id, n.name, n.unit_name, r.fdc_id, r.amount, CAST(r.rnk AS INTEGER) AS rank
FROM ranked r JOIN nutrient n ON n.id = r.nutrient_id
WHERE r.rnk <= 5
