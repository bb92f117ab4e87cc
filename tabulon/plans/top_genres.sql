-- Ten genres listed by the most films.
WITH g AS (
  SELECT DISTINCT mid, trim(x) AS genre
  FROM (SELECT mid, unnest(string_split(genres, '|')) AS x FROM films)
  WHERE trim(x) <> ''
)
SELECT genre, count(*) AS n FROM g GROUP BY genre ORDER BY n DESC, genre LIMIT 10
