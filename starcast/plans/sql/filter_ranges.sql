SELECT * FROM scored_repos WHERE stars >= 0 AND forks >= 0
