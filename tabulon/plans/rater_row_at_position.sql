-- The rater at zero-based position 5 in uid order.
SELECT * FROM raters ORDER BY uid LIMIT 1 OFFSET 5
