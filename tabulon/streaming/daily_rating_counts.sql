-- Events, distinct raters and mean rating per UTC day of event time.
WITH ev AS (
  SELECT DISTINCT uid, mid, rating, "timestamp" FROM film_ratings
  WHERE rating BETWEEN 1 AND 5 AND "timestamp" IS NOT NULL
)
SELECT DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS day,
       count(*) AS n_ratings, count(DISTINCT uid) AS n_raters, avg(rating) AS mean_rating
FROM ev GROUP BY 1
