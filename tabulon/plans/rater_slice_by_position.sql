-- Raters at positions 1 and 3 in uid order.
SELECT position, uid, sex, age, occupation, zip FROM (
  SELECT row_number() OVER (ORDER BY uid) - 1 AS position, * FROM raters)
WHERE position >= 1 AND position < 5 AND (position - 1) % 2 = 0
