SELECT movie_id, title, release_year
FROM clean_movies
QUALIFY release_year = min(release_year) OVER ()
