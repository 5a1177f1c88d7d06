-- Distinct rows of observations.
SELECT DISTINCT * FROM observations
