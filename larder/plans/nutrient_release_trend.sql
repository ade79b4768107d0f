-- Mean plausible amount per release and nutrient, with the previous release's mean and the change.
WITH per AS (
  SELECT m.release_date, n.name, n.unit_name, count(*) AS n_rows, avg(m.amount) AS avg_amount
  FROM food_nutrient m JOIN nutrient n ON CAST(m.nutrient_id AS DOUBLE) = n.nutrient_nbr
  WHERE NOT coalesce((n.unit_name IN ('G', 'MG') AND isnan(m.amount)) OR m.amount >= CASE n.unit_name WHEN 'G' THEN 100 WHEN 'MG' THEN 100000 END, FALSE)
  GROUP BY m.release_date, n.name, n.unit_name
), r AS (
  SELECT release_date, row_number() OVER (ORDER BY release_date) AS idx FROM (SELECT DISTINCT release_date FROM food_nutrient)
), cur AS (SELECT per.*, r.idx FROM per JOIN r ON per.release_date = r.release_date)
SELECT c.release_date, c.name, c.unit_name, c.n_rows, c.avg_amount, p.avg_amount AS prev_avg_amount,
       c.avg_amount - p.avg_amount AS change
FROM cur c LEFT JOIN cur p
  ON c.name IS NOT DISTINCT FROM p.name AND c.unit_name IS NOT DISTINCT FROM p.unit_name AND c.idx = p.idx + 1
