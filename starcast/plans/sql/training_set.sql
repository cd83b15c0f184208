-- The labelled training table in the join form: 7-day means by a range self-join,
-- future stars by a second one, restricted to eligible dates with some history.
WITH dates AS (SELECT DISTINCT date FROM repo_daily),
idx AS (SELECT date, row_number() OVER (ORDER BY date) AS pos, count(*) OVER () AS n FROM dates),
elig AS (
  SELECT i.date FROM idx i
  WHERE i.pos > 7 AND i.pos <= i.n - 2
    AND EXISTS (SELECT 1 FROM dates h WHERE h.date BETWEEN i.date - 7 AND i.date - 1)),
base AS (
  SELECT t.repo_id, t.date, avg(h.stars) AS s, avg(h.forks) AS f, avg(h.pushes) AS p
  FROM repo_daily t JOIN repo_daily h ON h.repo_id = t.repo_id AND h.date BETWEEN t.date - 7 AND t.date - 1
  GROUP BY t.repo_id, t.date),
fut AS (
  SELECT t.repo_id, t.date, sum(f.stars) AS fs
  FROM repo_daily t JOIN repo_daily f ON f.repo_id = t.repo_id AND f.date BETWEEN t.date + 1 AND t.date + 2
  GROUP BY t.repo_id, t.date),
feat AS (
  SELECT t.repo_id, t.repo_name, t.stars, t.forks, t.pushes, t.prs, t.issues, t.date,
         coalesce(b.s, 0) AS avg_stars_7d, coalesce(b.f, 0) AS avg_forks_7d, coalesce(b.p, 0) AS avg_pushes_7d,
         CAST(coalesce(u.fs, 0) AS BIGINT) AS future_stars
  FROM repo_daily t JOIN elig USING (date)
  LEFT JOIN base b ON b.repo_id = t.repo_id AND b.date = t.date
  LEFT JOIN fut u ON u.repo_id = t.repo_id AND u.date = t.date)
SELECT repo_id, repo_name, stars, forks, pushes, prs, issues, date, avg_stars_7d, avg_forks_7d, avg_pushes_7d,
       stars / (avg_stars_7d + 1.0) AS star_velocity, forks / (stars + 1.0) AS fork_ratio,
       pushes + prs + issues AS activity_score,
       CAST(future_stars >= 20 AS INTEGER) AS viral,
       CAST(future_stars >= avg_stars_7d * 3.0 AND future_stars >= 5 AS INTEGER) AS trending,
       future_stars
FROM feat
