-- Energy in kcal against energy in kJ per food and release.
WITH dm AS (SELECT DISTINCT release_date, id, fdc_id, nutrient_id, amount FROM food_nutrient),
e AS (
  SELECT m.release_date, m.fdc_id,
         avg(m.amount) FILTER (WHERE n.unit_name = 'KCAL' AND (m.amount IS NOT NULL AND NOT isnan(m.amount))) AS kcal,
         avg(m.amount) FILTER (WHERE n.unit_name = 'kJ' AND (m.amount IS NOT NULL AND NOT isnan(m.amount))) AS kj
  FROM dm m JOIN nutrient n ON CAST(m.nutrient_id AS DOUBLE) = n.nutrient_nbr
  WHERE n.name = 'Energy'
  GROUP BY m.release_date, m.fdc_id
)
SELECT release_date, fdc_id, kcal, kj, CASE WHEN kcal <> 0 THEN kj / kcal END AS ratio,
       CASE WHEN kcal <> 0 THEN (kj - 4.184 * kcal) / (4.184 * kcal) END AS deviation
FROM e WHERE kcal IS NOT NULL AND kj IS NOT NULL
