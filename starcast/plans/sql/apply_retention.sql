-- Days older than 2026-03-01 minus 8 days, with their row counts.
SELECT date, count(*) AS rows FROM repo_daily WHERE date < DATE '2026-02-21' GROUP BY date
