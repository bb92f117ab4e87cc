-- Survival counts and shares by sex, class and port.
WITH t AS (SELECT DISTINCT * FROM passenger_train),
long AS (
  SELECT 'Sex' AS attribute, lower(trim(Sex)) AS value, Survived FROM t
  UNION ALL SELECT 'Pclass', CAST(Pclass AS VARCHAR), Survived FROM t
  UNION ALL SELECT 'Embarked', upper(trim(Embarked)), Survived FROM t
)
SELECT attribute, value, died, survived,
       CAST(died AS DOUBLE) / nullif(died + survived, 0) AS died_share,
       CAST(survived AS DOUBLE) / nullif(died + survived, 0) AS survived_share
FROM (
  SELECT attribute, value, count(*) FILTER (WHERE Survived = 0) AS died,
         count(*) FILTER (WHERE Survived = 1) AS survived
  FROM long WHERE value IS NOT NULL GROUP BY attribute, value
)
