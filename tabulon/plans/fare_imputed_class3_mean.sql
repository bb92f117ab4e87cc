-- Missing Fare filled with the pooled class-3 mean fare.
WITH pooled AS (
  SELECT DISTINCT PassengerId, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked, true AS is_train
  FROM passenger_train
  UNION ALL
  SELECT PassengerId, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked, false AS is_train
  FROM passenger_test
),
m AS (SELECT avg(Fare) AS f FROM pooled WHERE Pclass = 3)
SELECT PassengerId, is_train, Pclass, coalesce(Fare, m.f) AS Fare FROM pooled CROSS JOIN m
