SELECT * FROM clean_credits
