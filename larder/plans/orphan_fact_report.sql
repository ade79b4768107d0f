-- Per release: measurements with no nutrient number, only a nutrient id, or no listed food.
WITH nbrs AS (SELECT DISTINCT nutrient_nbr FROM nutrient WHERE nutrient_nbr IS NOT NULL),
ids AS (SELECT DISTINCT id FROM nutrient WHERE id IS NOT NULL),
foods AS (SELECT DISTINCT release_date, k FROM (SELECT release_date, CASE WHEN regexp_full_match(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1), ''), '0') AS INTEGER) END AS k FROM food) WHERE k IS NOT NULL),
flagged AS (
  SELECT m.release_date, nb.nutrient_nbr IS NULL AS no_nbr, i.id IS NOT NULL AS has_id, f.k IS NULL AS no_food
  FROM food_nutrient m
  LEFT JOIN nbrs nb ON CAST(m.nutrient_id AS DOUBLE) = nb.nutrient_nbr
  LEFT JOIN ids i ON m.nutrient_id = i.id
  LEFT JOIN foods f ON f.release_date = m.release_date AND f.k = m.fdc_id
)
SELECT release_date, count(*) AS total_rows, count(*) FILTER (WHERE no_nbr) AS no_nutrient_nbr,
       count(*) FILTER (WHERE no_nbr AND has_id) AS id_only, count(*) FILTER (WHERE no_food) AS no_food
FROM flagged GROUP BY release_date
