-- Per-film event count and mean rating, for films with a title.
WITH ev AS (
  SELECT DISTINCT uid, mid, rating, "timestamp" FROM film_ratings
  WHERE rating BETWEEN 1 AND 5 AND "timestamp" IS NOT NULL
)
SELECT ev.mid, f.title, count(*) AS cou, avg(ev.rating) AS rating
FROM ev JOIN films f ON ev.mid = f.mid GROUP BY ev.mid, f.title
