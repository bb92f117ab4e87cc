-- Release year: drop the last character, keep the last four of the rest.
SELECT mid, title,
       CASE WHEN length(title) <= 1 THEN ''
            ELSE substr(substr(title, 1, length(title) - 1), greatest(length(title) - 1 - 3, 1), 4) END AS year
FROM films
