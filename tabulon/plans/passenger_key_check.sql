-- Ids on several rows of a table or in both tables, with copies and agreement.
WITH r AS (
  SELECT 'passenger_train' AS t, PassengerId, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked
  FROM passenger_train
  UNION ALL
  SELECT 'passenger_test' AS t, PassengerId, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked
  FROM passenger_test
)
SELECT t AS "table", PassengerId, count(*) AS copies,
       count(DISTINCT (Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked)) = 1 AS identical
FROM r GROUP BY t, PassengerId HAVING count(*) > 1
UNION ALL
SELECT 'both' AS "table", PassengerId, count(*) AS copies,
       count(DISTINCT (Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked)) = 1 AS identical
FROM r GROUP BY PassengerId HAVING count(DISTINCT t) > 1
