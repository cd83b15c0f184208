SELECT max(stars) AS max_stars, max(forks) AS max_forks FROM scored_repos
