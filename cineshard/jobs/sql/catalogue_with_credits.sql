SELECT m.*, c.actors, c.directors FROM clean_movies m JOIN clean_credits c ON c.id = m.movie_id
