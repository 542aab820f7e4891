-- uses: facts_by_week
SELECT user_id, week_start, avg(quality) AS avg_sleep_quality, count(session_id) AS sleep_sessions
FROM facts_by_week
WHERE source = 'sleep'
GROUP BY ALL
