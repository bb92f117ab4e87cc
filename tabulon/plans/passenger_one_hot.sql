-- Dummies for sex, ticket class and filled port.
WITH pooled AS (
  SELECT DISTINCT PassengerId, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked, true AS is_train
  FROM passenger_train
  UNION ALL
  SELECT PassengerId, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked, false AS is_train
  FROM passenger_test
),
norm AS (SELECT * REPLACE (upper(trim(Embarked)) AS Embarked) FROM pooled),
mode AS (SELECT Embarked AS e FROM norm WHERE Embarked IS NOT NULL GROUP BY Embarked ORDER BY count(*) DESC, Embarked LIMIT 1),
ported AS (SELECT norm.* REPLACE (coalesce(Embarked, mode.e) AS Embarked) FROM norm LEFT JOIN mode ON true)
SELECT PassengerId, is_train,
       CAST(coalesce(lower(trim(Sex)) = 'female', false) AS INT) AS Sex_female,
       CAST(coalesce(lower(trim(Sex)) = 'male', false) AS INT) AS Sex_male,
       CAST(coalesce(Pclass = 1, false) AS INT) AS Pclass_1,
       CAST(coalesce(Pclass = 2, false) AS INT) AS Pclass_2,
       CAST(coalesce(Pclass = 3, false) AS INT) AS Pclass_3,
       CAST(coalesce(Embarked = 'C', false) AS INT) AS Embarked_C,
       CAST(coalesce(Embarked = 'Q', false) AS INT) AS Embarked_Q,
       CAST(coalesce(Embarked = 'S', false) AS INT) AS Embarked_S
FROM ported
