-- Features of every row whose 7-day window holds some stored date, by a range self-join.
WITH dates AS (SELECT DISTINCT date FROM repo_daily),
ok AS (SELECT d.date FROM dates d WHERE EXISTS (SELECT 1 FROM dates h WHERE h.date BETWEEN d.date - 7 AND d.date - 1)),
base AS (
  SELECT t.repo_id, t.date, avg(h.stars) AS s, avg(h.forks) AS f, avg(h.pushes) AS p
  FROM repo_daily t JOIN repo_daily h ON h.repo_id = t.repo_id AND h.date BETWEEN t.date - 7 AND t.date - 1
  GROUP BY t.repo_id, t.date)
SELECT t.repo_id, t.repo_name, t.stars, t.forks, t.pushes, t.prs, t.issues, t.date,
       coalesce(b.s, 0) AS avg_stars_7d, coalesce(b.f, 0) AS avg_forks_7d, coalesce(b.p, 0) AS avg_pushes_7d,
       t.stars / (coalesce(b.s, 0) + 1.0) AS star_velocity, t.forks / (t.stars + 1.0) AS fork_ratio,
       t.pushes + t.prs + t.issues AS activity_score
FROM repo_daily t JOIN ok USING (date) LEFT JOIN base b ON b.repo_id = t.repo_id AND b.date = t.date
