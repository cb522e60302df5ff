"""Analytics beyond the dashboard: geography, trends, patients, vaccination courses and graphs."""
