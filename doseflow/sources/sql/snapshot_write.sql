SELECT * EXCLUDE (received_at) FROM dose_feed
