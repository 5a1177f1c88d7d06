-- Labelled rows followed by new rows, by column name.
SELECT * FROM observations
UNION ALL BY NAME
SELECT * FROM new_observations
