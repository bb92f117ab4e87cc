-- The five basic features with the highest chi-squared score.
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
d AS (SELECT PassengerId, Survived, CAST(Pclass AS DOUBLE) AS Pclass, CAST(Sex AS DOUBLE) AS Sex,
             CAST(Age AS DOUBLE) AS Age, CAST(SibSp AS DOUBLE) AS SibSp, CAST(Parch AS DOUBLE) AS Parch,
             CAST(Fare AS DOUBLE) AS Fare, CAST(Embarked AS DOUBLE) AS Embarked FROM b),
long AS (UNPIVOT d ON Pclass, Sex, Age, SibSp, Parch, Fare, Embarked INTO NAME feature VALUE x),
cls AS (SELECT Survived, count(*) AS n_c FROM d GROUP BY Survived),
o AS (SELECT feature, Survived, sum(x) AS o FROM long GROUP BY 1, 2),
fc AS (SELECT f.feature, cls.Survived, cls.n_c, coalesce(o.o, 0) AS o
       FROM (SELECT DISTINCT feature FROM long) f CROSS JOIN cls
       LEFT JOIN o ON o.feature = f.feature AND o.Survived IS NOT DISTINCT FROM cls.Survived),
tot AS (SELECT feature, sum(n_c) AS n, sum(o) AS t FROM fc GROUP BY feature),
e AS (SELECT fc.feature, fc.o, CAST(fc.n_c AS DOUBLE) / tot.n * tot.t AS e FROM fc JOIN tot ON fc.feature = tot.feature),
scores AS (SELECT feature, CASE WHEN bool_or(e = 0) THEN NULL ELSE sum((o - e) * (o - e) / e) END AS score
           FROM e GROUP BY feature)
SELECT feature, score FROM scores ORDER BY round(score, 6) DESC NULLS LAST, feature LIMIT 5
