-- Each valid rating event once, with its earliest arrival.
SELECT uid, mid, rating, "timestamp", min(ingested_at) AS first_ingested_at
FROM film_ratings WHERE rating BETWEEN 1 AND 5 AND "timestamp" IS NOT NULL
GROUP BY uid, mid, rating, "timestamp"
