-- Current rating per (uid, mid): greatest timestamp, then arrival, then rating.
WITH v AS (
  SELECT * FROM film_ratings WHERE rating BETWEEN 1 AND 5 AND "timestamp" IS NOT NULL
),
ranked AS (
  SELECT uid, mid, rating, "timestamp",
         row_number() OVER (PARTITION BY uid, mid ORDER BY "timestamp" DESC, ingested_at DESC, rating DESC) AS r
  FROM v
),
n AS (SELECT uid, mid, count(DISTINCT (rating, "timestamp")) AS n_events FROM v GROUP BY uid, mid)
SELECT ranked.uid, ranked.mid, rating, "timestamp", n_events
FROM ranked JOIN n ON ranked.uid = n.uid AND ranked.mid = n.mid WHERE r = 1
