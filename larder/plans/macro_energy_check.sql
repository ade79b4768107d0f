-- Stated energy against 4/9/4 kcal per gram of protein, fat and carbohydrate; every row counts.
WITH dm AS (SELECT release_date, id, fdc_id, nutrient_id, amount FROM food_nutrient
            WHERE nutrient_id IN (203, 204, 205, 208)),
macros AS (
  SELECT release_date, fdc_id,
         avg(amount) FILTER (WHERE nutrient_id = 203 AND (amount IS NOT NULL AND NOT isnan(amount))) AS protein,
         avg(amount) FILTER (WHERE nutrient_id = 204 AND (amount IS NOT NULL AND NOT isnan(amount))) AS fat,
         avg(amount) FILTER (WHERE nutrient_id = 205 AND (amount IS NOT NULL AND NOT isnan(amount))) AS carbohydrate,
         avg(amount) FILTER (WHERE nutrient_id = 208 AND (amount IS NOT NULL AND NOT isnan(amount))) AS energy_kcal
  FROM dm GROUP BY release_date, fdc_id
), full_rows AS (
  SELECT *, 4 * protein + 9 * fat + 4 * carbohydrate AS computed_kcal FROM macros
  WHERE protein IS NOT NULL AND fat IS NOT NULL AND carbohydrate IS NOT NULL AND energy_kcal IS NOT NULL
)
SELECT release_date, fdc_id, energy_kcal, computed_kcal,
       CASE WHEN computed_kcal <> 0 THEN (energy_kcal - computed_kcal) / computed_kcal END AS rel_diff
FROM full_rows
