-- Every second rater of the uid range [1, 5].
SELECT uid, sex, age, occupation, zip FROM (
  SELECT row_number() OVER (ORDER BY uid) - 1 AS p, * FROM raters WHERE uid BETWEEN 1 AND 5)
WHERE p % 2 = 0
