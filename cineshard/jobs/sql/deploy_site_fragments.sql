SELECT site, fragment, movie_id, genres, production_companies, production_countries, release_date,
       spoken_languages, cities, actors, director
FROM fragment_rows
