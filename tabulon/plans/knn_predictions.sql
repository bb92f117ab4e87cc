-- Majority label of the three nearest training passengers (Euclidean, unscaled basic
-- features; squared distances rounded to 9 decimals, ties going to the smaller training
-- id), by brute force.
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
tt AS (SELECT *, CAST(NULL AS BIGINT) AS Survived FROM passenger_test),
tc AS (
  SELECT PassengerId, Survived, Pclass,
         CASE lower(trim(Sex)) WHEN 'female' THEN 0 WHEN 'male' THEN 1 END AS Sex,
         Age, SibSp, Parch, Fare,
         CASE upper(trim(Embarked)) WHEN 'S' THEN 0 WHEN 'C' THEN 1 WHEN 'Q' THEN 2 END AS Embarked
  FROM tt
),
tm AS (SELECT avg(Age) AS a, avg(Fare) AS f FROM tc),
tp AS (SELECT Embarked AS e FROM tc WHERE Embarked IS NOT NULL GROUP BY Embarked ORDER BY count(*) DESC, Embarked LIMIT 1),
bt AS (
  SELECT PassengerId, Survived, Pclass, Sex, coalesce(Age, tm.a) AS Age, SibSp, Parch,
         coalesce(Fare, tm.f) AS Fare, coalesce(Embarked, tp.e) AS Embarked
  FROM tc CROSS JOIN tm LEFT JOIN tp ON true
),
d AS (
  SELECT q.PassengerId AS q, t.PassengerId AS tid, t.Survived AS y,
         round((q.Pclass - t.Pclass) * (q.Pclass - t.Pclass) + (q.Sex - t.Sex) * (q.Sex - t.Sex)
               + (q.Age - t.Age) * (q.Age - t.Age) + (q.Fare - t.Fare) * (q.Fare - t.Fare)
               + (q.Embarked - t.Embarked) * (q.Embarked - t.Embarked), 9) AS dist
  FROM bt q CROSS JOIN b t
),
r AS (SELECT q, y, row_number() OVER (PARTITION BY q ORDER BY dist, tid) AS rk FROM d)
SELECT q AS PassengerId, CAST(CASE WHEN 2 * sum(y) > count(*) THEN 1 ELSE 0 END AS BIGINT) AS Survived
FROM r WHERE rk <= 3 GROUP BY q
