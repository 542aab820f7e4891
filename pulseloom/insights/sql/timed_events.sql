-- Each fitness event that has a user and a time, once, with its positive duration in seconds.
SELECT DISTINCT *, greatest(duration_s, 0) AS seconds
FROM fitness_events
WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
