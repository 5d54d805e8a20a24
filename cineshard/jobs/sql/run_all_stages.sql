SELECT site, fragment, count(movie_id) AS row_count, count(DISTINCT movie_id) AS movies
FROM (SELECT site, unnest(if(director_table, [1, 2, 3], [1, 2])) AS fragment FROM site_rules)
LEFT JOIN fragment_rows USING (site, fragment)
GROUP BY site, fragment
