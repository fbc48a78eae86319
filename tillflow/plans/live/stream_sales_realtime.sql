SELECT platform, window_start, window_end, cents / 100 AS total_revenue
FROM closed_minutes
