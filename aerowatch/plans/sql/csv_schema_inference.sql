-- Type of every column of every delivered file: the first of integer, decimal, timestamp and text that all its values fit.
WITH l AS (
  SELECT file_name, line_no, string_split(text, ',') AS f
  FROM (SELECT file_name, line_no, regexp_replace(line, '\r\z', '') AS text
        FROM (SELECT DISTINCT ON (file_name, line_no) * FROM csv_lines)) WHERE text <> ''
),
h AS (SELECT file_name, unnest(range(1, len(f) + 1)) AS position, unnest(f) AS column_name FROM l WHERE line_no = 1),
v AS (
  SELECT h.file_name, h.position, h.column_name, l.line_no, nullif(l.f[h.position], '') AS v
  FROM h LEFT JOIN l ON l.file_name = h.file_name AND l.line_no <> 1
)
SELECT file_name, CAST(position AS INTEGER) AS position, column_name,
       CASE WHEN count(v) = 0 THEN 'text'
            WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
            WHEN bool_and(regexp_full_match(v, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                          AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'timestamp'
            ELSE 'text' END AS inferred_type,
       count(line_no) - count(v) AS n_missing
FROM v GROUP BY file_name, position, column_name
