-- Survival counts and shares by age band and fare band.
WITH t AS (SELECT DISTINCT * FROM passenger_train),
long AS (
  SELECT 'Age' AS attribute, CASE WHEN Age > 0 AND Age <= 14 THEN 0 WHEN Age > 14 AND Age <= 30 THEN 1 WHEN Age > 30 AND Age <= 45 THEN 2
            WHEN Age > 45 AND Age <= 60 THEN 3 WHEN Age > 60 AND Age <= 80 THEN 4 ELSE -1 END AS value, Survived FROM t
  UNION ALL SELECT 'Fare', CASE WHEN Fare > 0 AND Fare <= 15 THEN 0 WHEN Fare > 15 AND Fare <= 30 THEN 1 WHEN Fare > 30 AND Fare <= 45 THEN 2
            WHEN Fare > 45 AND Fare <= 60 THEN 3 WHEN Fare > 60 AND Fare <= 300 THEN 4 ELSE -1 END, Survived FROM t
)
SELECT attribute, CAST(value AS INT) AS bin, died, survived, died_share, survived_share FROM (SELECT attribute, value, died, survived,
       CAST(died AS DOUBLE) / nullif(died + survived, 0) AS died_share,
       CAST(survived AS DOUBLE) / nullif(died + survived, 0) AS survived_share
FROM (
  SELECT attribute, value, count(*) FILTER (WHERE Survived = 0) AS died,
         count(*) FILTER (WHERE Survived = 1) AS survived
  FROM long WHERE value IS NOT NULL GROUP BY attribute, value
))
