-- uses: timed_events
WITH days AS (
    SELECT user_id, event_ts::DATE AS day, coalesce(sum(step_increment), 0) >= 5000 AS at_goal
    FROM timed_events
    GROUP BY ALL
), streaks AS (
    SELECT user_id, min(day) AS first_day, max(day) AS last_day, count(*) AS length
    FROM (
        SELECT *, day - row_number() OVER (PARTITION BY user_id ORDER BY day)::INT AS streak
        FROM days
        WHERE at_goal
    )
    GROUP BY user_id, streak
), records AS (
    SELECT
        user_id,
        max(length) AS longest,
        first(first_day ORDER BY length DESC, first_day DESC) AS longest_start,
        max(DATE '2026-02-28' - first_day) FILTER (DATE '2026-02-27' BETWEEN first_day AND last_day)
            AS ongoing
    FROM streaks
    GROUP BY user_id
)
SELECT
    user_id,
    count(*) AS active_days,
    count(*) FILTER (at_goal) AS goal_days,
    coalesce(longest, 0) AS longest_streak,
    longest_start,
    coalesce(ongoing, 0) AS current_streak
FROM days LEFT JOIN records USING (user_id)
GROUP BY ALL
