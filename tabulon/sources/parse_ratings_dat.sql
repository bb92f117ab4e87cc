-- Valid ratings.dat lines: four '::' fields, integers after trimming, rating 1 to 5.
WITH l AS (
  SELECT file, line_no, string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', ''), '::') AS f
  FROM raw_lines WHERE suffix(file, '/ratings.dat')
),
t AS (SELECT file, line_no, len(f) AS n, trim(f[1]) AS a, trim(f[2]) AS b, trim(f[3]) AS c, trim(f[4]) AS d FROM l)
SELECT file, line_no, TRY_CAST(a AS BIGINT) AS uid, TRY_CAST(b AS BIGINT) AS mid,
       TRY_CAST(c AS BIGINT) AS rating, TRY_CAST(d AS BIGINT) AS "timestamp"
FROM t
WHERE n = 4
  AND regexp_full_match(a, '[+-]?[0-9]+') AND TRY_CAST(a AS BIGINT) IS NOT NULL
  AND regexp_full_match(b, '[+-]?[0-9]+') AND TRY_CAST(b AS BIGINT) IS NOT NULL
  AND regexp_full_match(c, '[+-]?[0-9]+') AND TRY_CAST(c AS BIGINT) BETWEEN 1 AND 5
  AND regexp_full_match(d, '[+-]?[0-9]+') AND TRY_CAST(d AS BIGINT) IS NOT NULL
