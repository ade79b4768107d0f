-- Measurements whose amount changed between consecutive releases.
WITH st AS (SELECT DISTINCT id, release_date, fdc_id, nutrient_id, amount FROM food_nutrient),
r AS (
  SELECT release_date, row_number() OVER (ORDER BY release_date) AS idx
  FROM (SELECT DISTINCT release_date FROM food_nutrient)
), cur AS (SELECT st.*, r.idx FROM st JOIN r ON st.release_date = r.release_date)
SELECT c.id, c.release_date, c.fdc_id, c.nutrient_id, p.amount AS old_amount, c.amount AS new_amount
FROM cur c JOIN cur p ON c.id = p.id AND c.idx = p.idx + 1
WHERE c.amount IS DISTINCT FROM p.amount
