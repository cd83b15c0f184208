-- Stored dates except the first 7 and the last 2, by position.
WITH idx AS (
  SELECT date, row_number() OVER (ORDER BY date) AS position, count(*) OVER () AS n
  FROM (SELECT DISTINCT date FROM repo_daily))
SELECT date, CAST(position AS INTEGER) AS position FROM idx WHERE position > 7 AND position <= n - 2
