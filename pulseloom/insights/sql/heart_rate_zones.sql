-- uses: timed_events, user_physiology
SELECT *, zone_s / nullif(sum(zone_s) OVER (PARTITION BY user_id, week_start), 0) AS time_share
FROM (
    SELECT
        user_id,
        date_trunc('week', event_ts)::DATE AS week_start,
        CASE WHEN heart_rate_bpm IS NULL OR max_hr_estimate IS NULL THEN -1 ELSE len([
            share FOR share IN [50, 60, 70, 80, 90] IF 100 * heart_rate_bpm >= share * max_hr_estimate
        ]) END AS hr_zone,
        count(*) AS event_count,
        sum(seconds)::BIGINT AS zone_s
    FROM timed_events LEFT JOIN user_physiology USING (user_id)
    GROUP BY ALL
)
