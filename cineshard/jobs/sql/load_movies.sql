SELECT * FROM clean_movies
