-- Unshuffled stratified folds (k 10): contiguous chunks of each class in id order.
WITH t AS (SELECT DISTINCT PassengerId, Survived FROM passenger_train),
o AS (SELECT PassengerId, Survived,
             row_number() OVER (PARTITION BY Survived ORDER BY PassengerId) - 1 AS p,
             count(*) OVER (PARTITION BY Survived) AS m FROM t)
SELECT PassengerId, Survived,
       CAST(CASE WHEN p < (m % 10) * (m // 10 + 1) THEN p // (m // 10 + 1)
                 ELSE (m % 10) + (p - (m % 10) * (m // 10 + 1)) // (m // 10) END AS INT) AS fold
FROM o
