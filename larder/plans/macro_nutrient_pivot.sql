-- Protein, fat, carbohydrate and energy means side by side per food and release.
WITH dm AS (SELECT DISTINCT release_date, id, fdc_id, nutrient_id, amount FROM food_nutrient
            WHERE nutrient_id IN (203, 204, 205, 208)),
macros AS (
  SELECT release_date, fdc_id,
         avg(amount) FILTER (WHERE nutrient_id = 203 AND (amount IS NOT NULL AND NOT isnan(amount))) AS protein,
         avg(amount) FILTER (WHERE nutrient_id = 204 AND (amount IS NOT NULL AND NOT isnan(amount))) AS fat,
         avg(amount) FILTER (WHERE nutrient_id = 205 AND (amount IS NOT NULL AND NOT isnan(amount))) AS carbohydrate,
         avg(amount) FILTER (WHERE nutrient_id = 208 AND (amount IS NOT NULL AND NOT isnan(amount))) AS energy_kcal
  FROM dm GROUP BY release_date, fdc_id
)
SELECT release_date, fdc_id, protein, fat, carbohydrate, energy_kcal FROM macros
