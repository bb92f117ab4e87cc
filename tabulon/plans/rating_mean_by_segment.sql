-- Mean rating and event count per normalised sex and age band.
WITH ev AS (
  SELECT DISTINCT uid, mid, rating, "timestamp" FROM film_ratings
  WHERE rating BETWEEN 1 AND 5 AND "timestamp" IS NOT NULL
)
SELECT upper(trim(r.sex)) AS sex, r.age, avg(ev.rating) AS mean_rating, count(*) AS n
FROM ev JOIN raters r ON ev.uid = r.uid
WHERE r.sex IS NOT NULL AND r.age IS NOT NULL
GROUP BY 1, 2
