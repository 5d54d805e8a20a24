SELECT * FROM clean_queries
