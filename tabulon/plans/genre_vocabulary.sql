-- Distinct genre names over all films.
WITH g AS (
  SELECT DISTINCT mid, trim(x) AS genre
  FROM (SELECT mid, unnest(string_split(genres, '|')) AS x FROM films)
  WHERE trim(x) <> ''
)
SELECT DISTINCT genre FROM g
