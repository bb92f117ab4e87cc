-- Training passengers without an age.
SELECT DISTINCT PassengerId, Pclass, Name FROM (SELECT DISTINCT * FROM passenger_train) WHERE Age IS NULL
