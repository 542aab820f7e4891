SELECT
    seq,
    unnest(['light', 'deep', 'rem']) AS stage,
    user_id,
    m / 60 AS hours_slept,
    unnest([0 * m, 0.6 * m, 0.8 * m]) AS start_min,
    unnest([0.6 * m, 0.8 * m, m]) AS end_min,
    unnest([light, deep, 100 - light - deep]) AS stage_pct
FROM (
    SELECT
        *,
        unnest(sleep_stage_breakdown),
        CASE WHEN end_ts > start_ts THEN (epoch_us(end_ts) - epoch_us(start_ts)) / 60e6 END AS m
    FROM sleep_sessions
)
