-- Events first arriving more than a day after they were made.
WITH e AS (
  SELECT uid, mid, rating, "timestamp", min(ingested_at) AS first_ingested_at
  FROM film_ratings WHERE "timestamp" IS NOT NULL
  GROUP BY uid, mid, rating, "timestamp"
)
SELECT uid, mid, rating, "timestamp", first_ingested_at,
       CAST(floor(epoch(first_ingested_at)) AS BIGINT) - "timestamp" AS delay_seconds
FROM e WHERE CAST(floor(epoch(first_ingested_at)) AS BIGINT) - "timestamp" > 86400
