SELECT sold_at::DATE AS sale_date, city, count(*) AS purchases,
       coalesce(sum(number_of_tickets), 0)::BIGINT AS tickets
FROM feed_messages
WHERE NOT malformed
GROUP BY sale_date, city
