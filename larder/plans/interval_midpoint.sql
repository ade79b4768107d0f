-- Midpoint of each birth-rate confidence interval.
SELECT year, county, state, (lower_confidence_limit + upper_confidence_limit) / 2 AS midpoint FROM birth_rate
