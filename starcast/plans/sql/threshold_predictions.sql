SELECT repo_id, viral_prob, CAST(viral_prob >= 0.7 AS INTEGER) AS viral_pred,
       'https://github.com/' || repo_name AS github_url
FROM scored_repos
