-- Gaussian naive Bayes: class priors, per-class means and population variances, each
-- variance increased by 1e-9 times the largest population variance of any feature.
WITH t AS (SELECT DISTINCT * FROM passenger_train),
c AS (
  SELECT PassengerId, Survived, Pclass,
         CASE lower(trim(Sex)) WHEN 'female' THEN 0 WHEN 'male' THEN 1 END AS Sex,
         Age, SibSp, Parch, Fare,
         CASE upper(trim(Embarked)) WHEN 'S' THEN 0 WHEN 'C' THEN 1 WHEN 'Q' THEN 2 END AS Embarked
  FROM t
),
m AS (SELECT avg(Age) AS a, avg(Fare) AS f FROM c),
p AS (SELECT Embarked AS e FROM c WHERE Embarked IS NOT NULL GROUP BY Embarked ORDER BY count(*) DESC, Embarked LIMIT 1),
b AS (
  SELECT PassengerId, Survived, Pclass, Sex, coalesce(Age, m.a) AS Age, SibSp, Parch,
         coalesce(Fare, m.f) AS Fare, coalesce(Embarked, p.e) AS Embarked
  FROM c CROSS JOIN m LEFT JOIN p ON true
),
tt AS (SELECT *, CAST(NULL AS BIGINT) AS Survived FROM passenger_test),
tc AS (
  SELECT PassengerId, Survived, Pclass,
         CASE lower(trim(Sex)) WHEN 'female' THEN 0 WHEN 'male' THEN 1 END AS Sex,
         Age, SibSp, Parch, Fare,
         CASE upper(trim(Embarked)) WHEN 'S' THEN 0 WHEN 'C' THEN 1 WHEN 'Q' THEN 2 END AS Embarked
  FROM tt
),
tm AS (SELECT avg(Age) AS a, avg(Fare) AS f FROM tc),
tp AS (SELECT Embarked AS e FROM tc WHERE Embarked IS NOT NULL GROUP BY Embarked ORDER BY count(*) DESC, Embarked LIMIT 1),
bt AS (
  SELECT PassengerId, Survived, Pclass, Sex, coalesce(Age, tm.a) AS Age, SibSp, Parch,
         coalesce(Fare, tm.f) AS Fare, coalesce(Embarked, tp.e) AS Embarked
  FROM tc CROSS JOIN tm LEFT JOIN tp ON true
),
e AS (SELECT greatest(var_pop(Pclass), var_pop(Sex), var_pop(Age), var_pop(Fare), var_pop(Embarked)) * 1e-9 AS eps FROM b),
cls AS (
  SELECT Survived AS c, count(*) * 1.0 / (SELECT count(*) FROM b) AS prior,
         avg(Pclass) AS m_Pclass, var_pop(Pclass) AS v_Pclass,
         avg(Sex) AS m_Sex, var_pop(Sex) AS v_Sex,
         avg(Age) AS m_Age, var_pop(Age) AS v_Age,
         avg(Fare) AS m_Fare, var_pop(Fare) AS v_Fare,
         avg(Embarked) AS m_Embarked, var_pop(Embarked) AS v_Embarked
  FROM b GROUP BY Survived
),
j AS (
  SELECT bt.PassengerId, cls.c, ln(cls.prior) + (-0.5 * ln(2 * pi() * (v_Pclass + eps)) - (bt.Pclass - m_Pclass) * (bt.Pclass - m_Pclass) / (2 * (v_Pclass + eps))) + (-0.5 * ln(2 * pi() * (v_Sex + eps)) - (bt.Sex - m_Sex) * (bt.Sex - m_Sex) / (2 * (v_Sex + eps))) + (-0.5 * ln(2 * pi() * (v_Age + eps)) - (bt.Age - m_Age) * (bt.Age - m_Age) / (2 * (v_Age + eps))) + (-0.5 * ln(2 * pi() * (v_Fare + eps)) - (bt.Fare - m_Fare) * (bt.Fare - m_Fare) / (2 * (v_Fare + eps))) + (-0.5 * ln(2 * pi() * (v_Embarked + eps)) - (bt.Embarked - m_Embarked) * (bt.Embarked - m_Embarked) / (2 * (v_Embarked + eps))) AS lj
  FROM bt CROSS JOIN cls CROSS JOIN e
),
w AS (
  SELECT PassengerId, max(CASE WHEN c = 0 THEN lj END) AS l0, max(CASE WHEN c = 1 THEN lj END) AS l1
  FROM j GROUP BY PassengerId
)
SELECT PassengerId, CAST(CASE WHEN l1 > l0 THEN 1 ELSE 0 END AS BIGINT) AS Survived,
       1.0 / (1.0 + exp(l0 - l1)) AS prob_1
FROM w
