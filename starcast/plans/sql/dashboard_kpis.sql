-- Headline counts with the default filters (0 to the largest values) and threshold 0.7.
SELECT count(*) AS total,
       count(*) FILTER (WHERE viral_prob >= 0.7 AND stars >= 0 AND forks >= 0) AS viral,
       count(*) FILTER (WHERE trending_prob >= 0.7) AS trending,
       count(*) FILTER (WHERE viral_prob >= 0.7 AND trending_prob >= 0.7) AS hot
FROM scored_repos
