-- Filled Fare as a z-score with pooled mean and population deviation.
WITH pooled AS (
  SELECT DISTINCT PassengerId, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked, true AS is_train
  FROM passenger_train
  UNION ALL
  SELECT PassengerId, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked, false AS is_train
  FROM passenger_test
),
m AS (SELECT avg(Fare) AS f FROM pooled WHERE Pclass = 3),
filled AS (SELECT PassengerId, is_train, coalesce(Fare, m.f) AS Fare FROM pooled CROSS JOIN m),
s AS (SELECT avg(Fare) AS mu, stddev_pop(Fare) AS sd FROM filled)
SELECT PassengerId, is_train, CASE WHEN sd = 0 THEN 0.0 ELSE (Fare - mu) / sd END AS Fare FROM filled CROSS JOIN s
