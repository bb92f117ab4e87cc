-- Normalised port with NULL filled by the pooled most frequent port.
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
SELECT PassengerId, is_train, Embarked FROM ported
