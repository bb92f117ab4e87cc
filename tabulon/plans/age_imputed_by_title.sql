-- Missing Age filled with the pooled mean known Age of the title.
WITH pooled AS (
  SELECT DISTINCT PassengerId, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked, true AS is_train
  FROM passenger_train
  UNION ALL
  SELECT PassengerId, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked, false AS is_train
  FROM passenger_test
),
titled AS (SELECT *, regexp_extract(Name, '([A-Za-z]+)\.', 1) AS Title FROM pooled),
m AS (SELECT Title, avg(Age) AS a FROM titled GROUP BY Title)
SELECT PassengerId, is_train, titled.Title, coalesce(Age, m.a) AS Age
FROM titled LEFT JOIN m ON titled.Title = m.Title
