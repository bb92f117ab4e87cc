-- Pearson r between every pair of numeric columns after basic encoding.
WITH t AS (SELECT DISTINCT * FROM passenger_train),
c AS (
  SELECT PassengerId, Survived, Pclass,
         CASE lower(trim(Sex)) WHEN 'female' THEN 0 WHEN 'male' THEN 1 END AS Sex,
         Age, SibSp, Parch, Fare,
         CASE upper(trim(Embarked)) WHEN 'S' THEN 0 WHEN 'C' THEN 1 WHEN 'Q' THEN 2 END AS Embarked
  FROM t
),
m AS (SELECT avg(Age) AS a, avg(Fare) AS f FROM c),
p AS (SELECT Embarked AS e FROM c WHERE Embarked IS NOT NULL GROUP BY Embarked ORDER BY count(*) DESC, Embarked LIMIT 1),
b AS (
  SELECT PassengerId, Survived, Pclass, Sex, coalesce(Age, m.a) AS Age, SibSp, Parch,
         coalesce(Fare, m.f) AS Fare, coalesce(Embarked, p.e) AS Embarked
  FROM c CROSS JOIN m LEFT JOIN p ON true
),
d AS (SELECT PassengerId, CAST(Survived AS DOUBLE) AS Survived, CAST(Pclass AS DOUBLE) AS Pclass,
             CAST(Sex AS DOUBLE) AS Sex, CAST(Age AS DOUBLE) AS Age, CAST(SibSp AS DOUBLE) AS SibSp,
             CAST(Parch AS DOUBLE) AS Parch, CAST(Fare AS DOUBLE) AS Fare, CAST(Embarked AS DOUBLE) AS Embarked FROM b),
long AS (UNPIVOT d ON Survived, Pclass, Sex, Age, SibSp, Parch, Fare, Embarked INTO NAME col VALUE v),
pairs AS (
  SELECT a.col AS col_a, b2.col AS col_b,
         regr_sxy(b2.v, a.v) / nullif(sqrt(regr_sxx(b2.v, a.v) * regr_syy(b2.v, a.v)), 0) AS r
  FROM long a JOIN long b2 ON a.PassengerId = b2.PassengerId GROUP BY 1, 2
),
corr AS (SELECT col_a, col_b, CASE WHEN col_a = col_b THEN CASE WHEN r IS NOT NULL THEN 1.0 END ELSE r END AS r FROM pairs)
SELECT col_a, col_b, r FROM corr
