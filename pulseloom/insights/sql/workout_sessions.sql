-- uses: timed_events
WITH spans AS (
    SELECT *, epoch_us(event_ts) AS starts, starts + 1000000 * seconds AS ends FROM timed_events
), reached AS (
    SELECT *, max(ends) OVER (
        PARTITION BY user_id ORDER BY starts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS covered
    FROM spans
), numbered AS (
    SELECT *, count(*) FILTER (starts > covered + 1800000000)
        OVER (PARTITION BY user_id ORDER BY starts, seq) AS session_no
    FROM reached
)
SELECT
    user_id,
    min(event_ts) AS session_start,
    max(event_ts + to_seconds(seconds)) AS session_end,
    count(*) AS event_count,
    coalesce(sum(step_increment), 0)::BIGINT AS steps,
    sum(greatest(ends - greatest(starts, covered), 0)) / 1e6 AS active_s,
    max(heart_rate_bpm) AS peak_hr
FROM numbered
GROUP BY user_id, session_no
