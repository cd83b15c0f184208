-- Card display values: truncated percentages, capped bar width, formatted numbers.
SELECT repo_id, 'https://github.com/' || repo_name AS github_url,
       CAST(trunc(viral_prob * 100) AS INTEGER) AS viral_pct,
       coalesce(CAST(trunc(trending_prob * 100) AS INTEGER), 0) AS trending_pct,
       least(star_velocity * 10, 100.0) AS bar_width,
       printf('%.1f', star_velocity) AS velocity_text,
       format('{:,}', stars) AS stars_text, format('{:,}', forks) AS forks_text
FROM scored_repos
