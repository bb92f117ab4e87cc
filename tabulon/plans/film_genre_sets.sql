-- Each film's distinct genre names in order of first appearance (split on '|', trimmed,
-- empty names dropped); empty genres give an empty list.
WITH parts AS (
  SELECT mid, trim(string_split(genres, '|')[i]) AS name, i
  FROM (SELECT mid, genres, generate_subscripts(string_split(genres, '|'), 1) AS i FROM films)
),
firsts AS (SELECT mid, name, min(i) AS i FROM parts WHERE name <> '' GROUP BY mid, name),
sets AS (SELECT mid, list(name ORDER BY i) AS genre_set FROM firsts GROUP BY mid)
SELECT f.mid, coalesce(s.genre_set, CAST([] AS VARCHAR[])) AS genre_set
FROM films f LEFT JOIN sets s ON f.mid = s.mid
