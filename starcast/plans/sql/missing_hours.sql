-- Hours of the covered span without an archive file.
WITH files AS (
  SELECT DISTINCT CAST(substr(file_name, 1, 10) AS DATE) AS date,
         CAST(regexp_extract(file_name, '^\d{4}-\d{2}-\d{2}-(\d{1,2})\.json\.gz$', 1) AS INTEGER) AS hour
  FROM event_lines),
span AS (
  SELECT CAST(d AS DATE) AS date, h AS hour
  FROM (SELECT min(date) AS lo, max(date) AS hi FROM files),
       generate_series(lo, hi, INTERVAL 1 DAY) AS g(d), generate_series(0, 23) AS s(h))
SELECT s.date, CAST(s.hour AS INTEGER) AS hour, strftime(s.date, '%Y-%m-%d') || '-' || s.hour || '.json.gz' AS expected_file
FROM span s ANTI JOIN files f ON f.date = s.date AND f.hour = s.hour
