-- Passengers per outcome.
SELECT Survived, count(*) AS n FROM (SELECT DISTINCT * FROM passenger_train)
WHERE Survived IS NOT NULL GROUP BY Survived ORDER BY n DESC, Survived
