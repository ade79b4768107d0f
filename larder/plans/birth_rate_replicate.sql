-- 61 copies of each birth-rate row with renamed limits, midpoint and limit copies.
SELECT year, county, state, birth_rate, lower_confidence_limit AS lcl, upper_confidence_limit AS ucl,
       (lower_confidence_limit + upper_confidence_limit) / 2 AS avg,
       lower_confidence_limit AS lcl2, upper_confidence_limit AS ucl2
FROM birth_rate, range(61) AS copies(i)
