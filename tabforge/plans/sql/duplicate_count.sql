-- Rows that repeat an earlier row in every column.
SELECT CAST((SELECT count(*) FROM observations) - (SELECT count(*) FROM (SELECT DISTINCT * FROM observations)) AS BIGINT) AS n_duplicates
