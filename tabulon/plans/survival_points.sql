-- Counts per raw value and outcome for Age and Fare.
WITH t AS (SELECT DISTINCT * FROM passenger_train),
long AS (SELECT 'Age' AS attribute, Age AS value, Survived FROM t UNION ALL SELECT 'Fare', Fare, Survived FROM t)
SELECT attribute, value, Survived, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL
