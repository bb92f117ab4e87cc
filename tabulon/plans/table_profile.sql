-- Per-column type and non-NULL count of the raw training table.
SELECT CAST(0 AS INT) AS position, 'PassengerId' AS "column", 'bigint' AS type, count(PassengerId) AS non_null, count(*) AS "rows" FROM passenger_train
UNION ALL
SELECT CAST(1 AS INT) AS position, 'Survived' AS "column", 'bigint' AS type, count(Survived) AS non_null, count(*) AS "rows" FROM passenger_train
UNION ALL
SELECT CAST(2 AS INT) AS position, 'Pclass' AS "column", 'bigint' AS type, count(Pclass) AS non_null, count(*) AS "rows" FROM passenger_train
UNION ALL
SELECT CAST(3 AS INT) AS position, 'Name' AS "column", 'string' AS type, count(Name) AS non_null, count(*) AS "rows" FROM passenger_train
UNION ALL
SELECT CAST(4 AS INT) AS position, 'Sex' AS "column", 'string' AS type, count(Sex) AS non_null, count(*) AS "rows" FROM passenger_train
UNION ALL
SELECT CAST(5 AS INT) AS position, 'Age' AS "column", 'double' AS type, count(Age) AS non_null, count(*) AS "rows" FROM passenger_train
UNION ALL
SELECT CAST(6 AS INT) AS position, 'SibSp' AS "column", 'bigint' AS type, count(SibSp) AS non_null, count(*) AS "rows" FROM passenger_train
UNION ALL
SELECT CAST(7 AS INT) AS position, 'Parch' AS "column", 'bigint' AS type, count(Parch) AS non_null, count(*) AS "rows" FROM passenger_train
UNION ALL
SELECT CAST(8 AS INT) AS position, 'Ticket' AS "column", 'string' AS type, count(Ticket) AS non_null, count(*) AS "rows" FROM passenger_train
UNION ALL
SELECT CAST(9 AS INT) AS position, 'Fare' AS "column", 'double' AS type, count(Fare) AS non_null, count(*) AS "rows" FROM passenger_train
UNION ALL
SELECT CAST(10 AS INT) AS position, 'Cabin' AS "column", 'string' AS type, count(Cabin) AS non_null, count(*) AS "rows" FROM passenger_train
UNION ALL
SELECT CAST(11 AS INT) AS position, 'Embarked' AS "column", 'string' AS type, count(Embarked) AS non_null, count(*) AS "rows" FROM passenger_train
