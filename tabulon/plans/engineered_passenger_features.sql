-- The thirteen engineered features from pooled statistics.
WITH pooled AS (
  SELECT DISTINCT PassengerId, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked, true AS is_train
  FROM passenger_train
  UNION ALL
  SELECT PassengerId, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked, false AS is_train
  FROM passenger_test
),
norm AS (SELECT * REPLACE (upper(trim(Embarked)) AS Embarked) FROM pooled),
mode AS (SELECT Embarked AS e FROM norm WHERE Embarked IS NOT NULL GROUP BY Embarked ORDER BY count(*) DESC, Embarked LIMIT 1),
ported AS (SELECT norm.* REPLACE (coalesce(Embarked, mode.e) AS Embarked) FROM norm LEFT JOIN mode ON true),
titled AS (SELECT *, regexp_extract(Name, '([A-Za-z]+)\.', 1) AS Title FROM ported),
ta AS (SELECT Title, avg(Age) AS a FROM titled GROUP BY Title),
aged AS (SELECT titled.* REPLACE (coalesce(Age, ta.a) AS Age) FROM titled LEFT JOIN ta ON titled.Title = ta.Title),
f3 AS (SELECT avg(Fare) AS f FROM aged WHERE Pclass = 3),
fared AS (SELECT aged.* REPLACE (coalesce(Fare, f3.f) AS Fare) FROM aged CROSS JOIN f3),
s AS (SELECT avg(Fare) AS mu, stddev_pop(Fare) AS sd FROM fared)
SELECT PassengerId, is_train,
       CASE WHEN Age > 0 AND Age <= 14 THEN 0 WHEN Age > 14 AND Age <= 30 THEN 1 WHEN Age > 30 AND Age <= 45 THEN 2
            WHEN Age > 45 AND Age <= 60 THEN 3 WHEN Age > 60 AND Age <= 80 THEN 4 ELSE -1 END AS Age,
       CASE WHEN sd = 0 THEN 0.0 ELSE (Fare - mu) / sd END AS Fare,
       SibSp + Parch AS FamilySize,
       CAST(Cabin IS NULL AS INT) AS Cabin_null,
       CAST(Cabin IS NOT NULL AS INT) AS Cabin_nnull,
       CAST(coalesce(lower(trim(Sex)) = 'female', false) AS INT) AS Sex_female,
       CAST(coalesce(lower(trim(Sex)) = 'male', false) AS INT) AS Sex_male,
       CAST(coalesce(Pclass = 1, false) AS INT) AS Pclass_1,
       CAST(coalesce(Pclass = 2, false) AS INT) AS Pclass_2,
       CAST(coalesce(Pclass = 3, false) AS INT) AS Pclass_3,
       CAST(coalesce(Embarked = 'C', false) AS INT) AS Embarked_C,
       CAST(coalesce(Embarked = 'Q', false) AS INT) AS Embarked_Q,
       CAST(coalesce(Embarked = 'S', false) AS INT) AS Embarked_S
FROM fared CROSS JOIN s
