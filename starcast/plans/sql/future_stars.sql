-- Stars of the same repository on the two calendar days after each row, by two joins.
SELECT g.repo_id, g.date, g.stars,
       CAST(coalesce(d1.stars, 0) + coalesce(d2.stars, 0) AS BIGINT) AS future_stars
FROM repo_daily g
LEFT JOIN repo_daily d1 ON d1.repo_id = g.repo_id AND d1.date = g.date + 1
LEFT JOIN repo_daily d2 ON d2.repo_id = g.repo_id AND d2.date = g.date + 2
