SELECT DISTINCT * FROM rate_feed
