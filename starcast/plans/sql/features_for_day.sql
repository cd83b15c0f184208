-- Features of every repository active on 2026-02-28, in the join form: today's rows
-- left-joined to the 7-day means of the days before.
WITH today AS (SELECT * FROM repo_daily WHERE date = DATE '2026-02-28'),
base AS (
  SELECT repo_id, avg(stars) AS s, avg(forks) AS f, avg(pushes) AS p
  FROM repo_daily WHERE date BETWEEN DATE '2026-02-21' AND DATE '2026-02-27' GROUP BY repo_id)
SELECT t.repo_id, t.repo_name, t.stars, t.forks, t.pushes, t.prs, t.issues, t.date,
       coalesce(b.s, 0) AS avg_stars_7d, coalesce(b.f, 0) AS avg_forks_7d, coalesce(b.p, 0) AS avg_pushes_7d,
       t.stars / (coalesce(b.s, 0) + 1.0) AS star_velocity, t.forks / (t.stars + 1.0) AS fork_ratio,
       t.pushes + t.prs + t.issues AS activity_score
FROM today t LEFT JOIN base b USING (repo_id)
