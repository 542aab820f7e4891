SELECT
    seq,
    user_id,
    count(*) OVER recent AS window_size,
    avg(coalesce(heart_rate_bpm, 0)) OVER recent AS avg_hr,
    avg(coalesce(step_increment, 0)) OVER recent AS avg_step
FROM (SELECT DISTINCT * FROM fitness_events WHERE user_id IS NOT NULL)
WINDOW recent AS (PARTITION BY user_id ORDER BY seq ROWS 29 PRECEDING)
