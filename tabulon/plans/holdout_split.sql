-- Seeded split: the first floor(0.75 n) ids in md5('17:' || id) order fit the model.
WITH ids AS (SELECT DISTINCT PassengerId FROM passenger_train),
o AS (SELECT PassengerId,
             row_number() OVER (ORDER BY md5('17:' || CAST(PassengerId AS VARCHAR)), PassengerId) - 1 AS p,
             count(*) OVER () AS n FROM ids)
SELECT PassengerId, p < floor(0.75 * n) AS is_fit FROM o
