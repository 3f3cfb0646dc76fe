SELECT seq, user_id, created_at, prior_max FROM ({{tweets_prior}}) WHERE created_at < prior_max
