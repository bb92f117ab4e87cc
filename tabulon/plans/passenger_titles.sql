-- Honorific: first run of ASCII letters followed by a dot.
WITH pooled AS (
  SELECT DISTINCT PassengerId, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked, true AS is_train
  FROM passenger_train
  UNION ALL
  SELECT PassengerId, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked, false AS is_train
  FROM passenger_test
)
SELECT PassengerId, is_train, Name, regexp_extract(Name, '([A-Za-z]+)\.', 1) AS Title FROM pooled
