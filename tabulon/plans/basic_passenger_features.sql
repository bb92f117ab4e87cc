-- Sex and port codes; port filled with the modal code, Age and Fare with the table means.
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
)
SELECT PassengerId, Survived, Pclass, Sex, Age, Fare, Embarked FROM b
