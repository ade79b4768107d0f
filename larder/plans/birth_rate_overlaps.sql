-- Counties whose birth-rate confidence intervals overlap in a year.
WITH kept AS (
  SELECT year, state, county, lower_confidence_limit AS lo, upper_confidence_limit AS hi FROM birth_rate
  WHERE NOT isnan(lower_confidence_limit) AND NOT isnan(upper_confidence_limit) AND lower_confidence_limit <= upper_confidence_limit
)
SELECT a.year, a.state AS state_a, a.county AS county_a, b.state AS state_b, b.county AS county_b,
       count(*) FILTER (a.lo <= b.hi AND b.lo <= a.hi) AS "overlaps", count(*) AS pairs
FROM kept a JOIN kept b ON a.year = b.year AND (a.state < b.state OR (a.state = b.state AND a.county < b.county))
GROUP BY ALL HAVING count(*) FILTER (a.lo <= b.hi AND b.lo <= a.hi) > 0
