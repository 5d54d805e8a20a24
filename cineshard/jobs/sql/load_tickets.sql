SELECT user_id, movie_id, number_of_tickets, nullif(city, '') AS city, cinema_id FROM tickets
