SELECT message_id, user_id, movie_id, number_of_tickets, city, cinema_id, malformed
FROM feed_messages
WHERE csv_line IS DISTINCT FROM 'user_id,movie_id,number_of_tickets,city,cinema_id'
