-- Rows and columns of observations.
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'observations') AS INTEGER) AS n_columns
FROM observations
