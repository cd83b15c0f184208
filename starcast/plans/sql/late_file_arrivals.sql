-- Files whose last line landed after 06:00 UTC on the day after the file's day.
WITH per_file AS (
  SELECT file_name, max(arrived_at) AS arrived_at, count(*) AS lines,
         CAST(substr(file_name, 1, 10) AS DATE) AS date,
         CAST(regexp_extract(file_name, '^\d{4}-\d{2}-\d{2}-(\d{1,2})\.json\.gz$', 1) AS INTEGER) AS hour
  FROM event_lines GROUP BY file_name)
SELECT file_name, date, hour, arrived_at,
       (epoch_us(arrived_at) - (epoch_us(CAST(date AS TIMESTAMP)) + (hour + 1) * 3600000000)) / 3600000000.0 AS hours_late,
       lines
FROM per_file
WHERE epoch_us(arrived_at) > epoch_us(CAST(date AS TIMESTAMP)) + 30 * 3600000000
