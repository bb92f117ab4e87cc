-- Right-closed band codes of raw Age and Fare.
WITH pooled AS (
  SELECT DISTINCT PassengerId, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked, true AS is_train
  FROM passenger_train
  UNION ALL
  SELECT PassengerId, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked, false AS is_train
  FROM passenger_test
)
SELECT PassengerId, is_train, CASE WHEN Age > 0 AND Age <= 14 THEN 0 WHEN Age > 14 AND Age <= 30 THEN 1 WHEN Age > 30 AND Age <= 45 THEN 2
            WHEN Age > 45 AND Age <= 60 THEN 3 WHEN Age > 60 AND Age <= 80 THEN 4 ELSE -1 END AS age_bin, CASE WHEN Fare > 0 AND Fare <= 15 THEN 0 WHEN Fare > 15 AND Fare <= 30 THEN 1 WHEN Fare > 30 AND Fare <= 45 THEN 2
            WHEN Fare > 45 AND Fare <= 60 THEN 3 WHEN Fare > 60 AND Fare <= 300 THEN 4 ELSE -1 END AS fare_bin FROM pooled
