-- Natural log of the filled Fare, 0 where it is not positive.
WITH pooled AS (
  SELECT DISTINCT PassengerId, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked, true AS is_train
  FROM passenger_train
  UNION ALL
  SELECT PassengerId, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked, false AS is_train
  FROM passenger_test
),
m AS (SELECT avg(Fare) AS f FROM pooled WHERE Pclass = 3),
filled AS (SELECT PassengerId, is_train, coalesce(Fare, m.f) AS Fare FROM pooled CROSS JOIN m)
SELECT PassengerId, is_train, CASE WHEN Fare > 0 THEN ln(Fare) WHEN Fare IS NOT NULL THEN 0.0 END AS log_fare FROM filled
