-- The five raters with the smallest uid.
SELECT * FROM raters ORDER BY uid LIMIT 5
