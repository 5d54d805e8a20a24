SELECT DISTINCT
    site, movie_id, m.genres, m.production_companies, m.production_countries,
    m.release_date AS release_year, m.spoken_languages, m.cities, m.actors, d.director AS directors
FROM typed_fragment_versions m JOIN typed_fragment_versions d USING (updated, site, movie_id)
WHERE NOT updated AND m.fragment < 3 AND d.fragment = 3
