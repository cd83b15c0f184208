SELECT row_number() OVER (ORDER BY viral_prob DESC, repo_id) AS rank,
       repo_id, repo_name, stars, star_velocity, viral_prob
FROM scored_repos
