-- The rater with uid 7.
SELECT * FROM raters WHERE uid = 7
