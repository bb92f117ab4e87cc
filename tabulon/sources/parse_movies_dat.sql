-- Valid movies.dat lines: three '::' fields and an integer id; title and genres verbatim.
WITH l AS (
  SELECT file, line_no, string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', ''), '::') AS f
  FROM raw_lines WHERE suffix(file, '/movies.dat')
)
SELECT file, line_no, TRY_CAST(trim(f[1]) AS BIGINT) AS mid, f[2] AS title, f[3] AS genres
FROM l
WHERE len(f) = 3 AND regexp_full_match(trim(f[1]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[1]) AS BIGINT) IS NOT NULL
