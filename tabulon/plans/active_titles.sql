-- Titles with at least 100 rating events.
WITH ev AS (
  SELECT DISTINCT uid, mid, rating, "timestamp" FROM film_ratings
  WHERE rating BETWEEN 1 AND 5 AND "timestamp" IS NOT NULL
),
facts AS (
  SELECT ev.uid, ev.mid, ev.rating, ev."timestamp", r.sex, r.age, r.occupation, r.zip, f.title, f.genres
  FROM ev JOIN raters r ON ev.uid = r.uid JOIN films f ON ev.mid = f.mid
),
stats AS (
  SELECT title, count(*) AS cou, avg(rating) AS rating,
         avg(CASE WHEN upper(trim(sex)) = 'F' THEN rating END) AS F,
         avg(CASE WHEN upper(trim(sex)) = 'M' THEN rating END) AS M,
         stddev_samp(rating) AS std
  FROM facts GROUP BY title
)
SELECT title, cou FROM stats WHERE cou >= 100
