SELECT CAST(row_number() OVER (ORDER BY viral_prob DESC, repo_id) AS INTEGER) AS rank,
       repo_id, repo_name, stars, forks, star_velocity, viral_prob, trending_prob
FROM scored_repos WHERE viral_prob >= 0.7 AND trending_prob >= 0.7 AND stars >= 0 AND forks >= 0
ORDER BY viral_prob DESC, repo_id LIMIT 50
