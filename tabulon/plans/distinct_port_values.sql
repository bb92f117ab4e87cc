-- Distinct stored ports, NULL included.
SELECT DISTINCT Embarked FROM passenger_train
