-- Women raters in the age band above 50.
SELECT * FROM raters WHERE age > 50 AND upper(trim(sex)) = 'F'
