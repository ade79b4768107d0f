-- Exact Jaccard over all pairs of foods of the latest release; pairs at 0.9 or above.
WITH k AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(fdc_id, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1), ''), '0') AS INTEGER) END AS k, ingredients FROM branded_food
  WHERE release_date = (SELECT max(release_date) FROM branded_food)
), t AS (
  SELECT DISTINCT k, tok FROM (SELECT k, lower(unnest(regexp_split_to_array(ingredients, '[^\p{L}\p{Nd}]+'))) AS tok FROM k WHERE k IS NOT NULL)
  WHERE tok <> ''
), sz AS (SELECT k, count(*) AS n FROM t GROUP BY k),
inter AS (
  SELECT a.k AS ka, b.k AS kb, count(*) AS i FROM t a JOIN t b ON a.tok = b.tok AND a.k < b.k GROUP BY a.k, b.k
)
SELECT ka AS fdc_id_a, kb AS fdc_id_b, CAST(i AS DOUBLE) / (sa.n + sb.n - i) AS jaccard
FROM inter JOIN sz sa ON sa.k = ka JOIN sz sb ON sb.k = kb
WHERE CAST(i AS DOUBLE) / (sa.n + sb.n - i) >= 0.9
