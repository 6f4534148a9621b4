-- Per landing file: feed or not, name stamp, delivery lag, and the earliest earlier file with the same lines.
WITH files AS (
  SELECT file_name, modified_at, suffix(file_name, '.json') AS is_feed,
         try_strptime(nullif(regexp_extract(file_name, '([0-9]{8}_[0-9]{6})', 1), ''), '%Y%m%d_%H%M%S') AS stamp
  FROM landing_files
),
lines AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, body FROM feed_lines),
content AS (
  SELECT f.file_name, f.modified_at,
         coalesce(string_agg(l.body, chr(10) ORDER BY l.line_no), '') || '#' || count(l.line_no) AS text
  FROM files f LEFT JOIN lines l ON f.file_name = l.file_name
  WHERE f.is_feed GROUP BY f.file_name, f.modified_at
),
firsts AS (
  SELECT text, arg_min(file_name, (modified_at, file_name)) AS first_name FROM content GROUP BY text
)
SELECT f.file_name, f.is_feed, timezone('UTC', f.stamp) AS name_stamp,
       CAST(epoch(f.modified_at) - epoch(timezone('UTC', f.stamp)) AS BIGINT) AS lag_seconds,
       CASE WHEN x.first_name <> f.file_name THEN x.first_name END AS copy_of
FROM files f LEFT JOIN content c ON f.file_name = c.file_name LEFT JOIN firsts x ON c.text = x.text
