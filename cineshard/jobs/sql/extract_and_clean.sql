SELECT 'users' AS table_name, count(*) AS row_count, count(*) - count(user_id) AS null_ids,
       count(DISTINCT user_id) AS distinct_ids
FROM users
UNION ALL
SELECT 'tickets', count(*), count(*) - count(user_id), count(DISTINCT user_id) FROM tickets
UNION ALL
SELECT 'credits', count(*), count(*) - count(id), count(DISTINCT id) FROM credits
UNION ALL
SELECT 'queries', count(*), count(*) - count(user_id), count(DISTINCT user_id) FROM queries
UNION ALL
SELECT 'movies', count(*), count(*) - count(movie_id), count(DISTINCT movie_id) FROM movies
