-- Share of six genres among rating events of four occupations; an event counts once for
-- each selected genre its film lists, shares divide by the row's total over those genres.
WITH ev AS (
  SELECT DISTINCT uid, mid, rating, "timestamp" FROM film_ratings
  WHERE rating BETWEEN 1 AND 5 AND "timestamp" IS NOT NULL
),
g AS (
  SELECT DISTINCT mid, trim(x) AS genre
  FROM (SELECT mid, unnest(string_split(genres, '|')) AS x FROM films)
  WHERE trim(x) <> ''
),
c AS (
  SELECT r.occupation, g.genre, count(*) AS n
  FROM ev JOIN raters r ON ev.uid = r.uid JOIN g ON ev.mid = g.mid
  WHERE r.occupation IN (9, 11, 17, 18)
    AND g.genre IN ('Action', 'Thriller', 'Romance', 'Horror', 'Adventure', 'Sci-Fi')
  GROUP BY 1, 2
),
occ AS (
  SELECT DISTINCT r.occupation FROM ev JOIN raters r ON ev.uid = r.uid JOIN films f ON ev.mid = f.mid
  WHERE r.occupation IN (9, 11, 17, 18)
),
w AS (
  SELECT occ.occupation,
         coalesce(sum(n) FILTER (WHERE genre = 'Action'), 0) AS a,
         coalesce(sum(n) FILTER (WHERE genre = 'Thriller'), 0) AS t,
         coalesce(sum(n) FILTER (WHERE genre = 'Romance'), 0) AS ro,
         coalesce(sum(n) FILTER (WHERE genre = 'Horror'), 0) AS h,
         coalesce(sum(n) FILTER (WHERE genre = 'Adventure'), 0) AS ad,
         coalesce(sum(n) FILTER (WHERE genre = 'Sci-Fi'), 0) AS s
  FROM occ LEFT JOIN c ON occ.occupation = c.occupation GROUP BY occ.occupation
)
SELECT CASE occupation WHEN 9 THEN 'homemaker' WHEN 11 THEN 'lawyer' WHEN 17 THEN 'engineer'
                       WHEN 18 THEN 'tradesman' END AS occupation,
       a / nullif(a + t + ro + h + ad + s, 0) AS "Action",
       t / nullif(a + t + ro + h + ad + s, 0) AS "Thriller",
       ro / nullif(a + t + ro + h + ad + s, 0) AS "Romance",
       h / nullif(a + t + ro + h + ad + s, 0) AS "Horror",
       ad / nullif(a + t + ro + h + ad + s, 0) AS "Adventure",
       s / nullif(a + t + ro + h + ad + s, 0) AS "Sci-Fi"
FROM w
