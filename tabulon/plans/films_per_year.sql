-- Films per title year for the ten greatest years in string order.
WITH y AS (
  SELECT CASE WHEN length(title) <= 1 THEN ''
              ELSE substr(substr(title, 1, length(title) - 1), greatest(length(title) - 1 - 3, 1), 4) END AS year
  FROM films
)
SELECT year, count(*) AS n FROM y GROUP BY year ORDER BY year DESC LIMIT 10
