SELECT * FROM updated_movies
