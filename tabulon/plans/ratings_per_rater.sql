-- Events and distinct films per rater.
WITH ev AS (
  SELECT DISTINCT uid, mid, rating, "timestamp" FROM film_ratings
  WHERE rating BETWEEN 1 AND 5 AND "timestamp" IS NOT NULL
)
SELECT uid, count(*) AS n_events, count(DISTINCT mid) AS n_films FROM ev GROUP BY uid
