-- Seeded k-fold (k 5): contiguous chunks of the md5('17:' || id) order.
WITH ids AS (SELECT DISTINCT PassengerId FROM passenger_train),
o AS (SELECT PassengerId,
             row_number() OVER (ORDER BY md5('17:' || CAST(PassengerId AS VARCHAR)), PassengerId) - 1 AS p,
             count(*) OVER () AS n FROM ids)
SELECT PassengerId,
       CAST(CASE WHEN p < (n % 5) * (n // 5 + 1) THEN p // (n // 5 + 1)
                 ELSE (n % 5) + (p - (n % 5) * (n // 5 + 1)) // (n // 5) END AS INT) AS fold
FROM o
