-- Valid users.dat lines: five '::' fields with validated sex, age band and occupation codes.
WITH l AS (
  SELECT file, line_no, string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', ''), '::') AS f
  FROM raw_lines WHERE suffix(file, '/users.dat')
),
t AS (SELECT file, line_no, len(f) AS n, trim(f[1]) AS a, trim(f[2]) AS b, trim(f[3]) AS c, trim(f[4]) AS d,
             trim(f[5]) AS e FROM l)
SELECT file, line_no, TRY_CAST(a AS BIGINT) AS uid, b AS sex, TRY_CAST(c AS BIGINT) AS age,
       TRY_CAST(d AS BIGINT) AS occupation, nullif(e, '') AS zip
FROM t
WHERE n = 5
  AND regexp_full_match(a, '[+-]?[0-9]+') AND TRY_CAST(a AS BIGINT) IS NOT NULL
  AND b IN ('M', 'F')
  AND regexp_full_match(c, '[+-]?[0-9]+') AND TRY_CAST(c AS BIGINT) IN (1, 18, 25, 35, 45, 50, 56)
  AND regexp_full_match(d, '[+-]?[0-9]+') AND TRY_CAST(d AS BIGINT) BETWEEN 0 AND 20
