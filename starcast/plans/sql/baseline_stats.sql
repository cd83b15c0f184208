-- Means over the existing rows of the 7 days before 2026-02-28.
SELECT repo_id, avg(stars) AS avg_stars_7d, avg(forks) AS avg_forks_7d, avg(pushes) AS avg_pushes_7d
FROM repo_daily WHERE date BETWEEN DATE '2026-02-21' AND DATE '2026-02-27' GROUP BY repo_id
