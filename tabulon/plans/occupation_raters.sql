-- Raters who are homemakers, lawyers, engineers or tradesmen.
SELECT * FROM raters WHERE occupation IN (9, 11, 17, 18)
