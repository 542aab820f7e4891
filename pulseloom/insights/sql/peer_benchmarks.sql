-- uses: timed_events, current_users
SELECT
    *,
    count(*) OVER peers AS peer_count,
    rank() OVER (peers ORDER BY steps DESC) AS step_rank,
    (rank() OVER (peers ORDER BY steps) - 1) / peer_count AS share_below,
    median(steps) OVER peers AS peer_median
FROM (
    SELECT
        user_id,
        date_trunc('week', event_ts)::DATE AS week_start,
        coalesce(goal_type, 'unknown') AS peer_group,
        coalesce(sum(step_increment), 0)::BIGINT AS steps
    FROM timed_events LEFT JOIN current_users USING (user_id)
    GROUP BY ALL
)
WINDOW peers AS (PARTITION BY week_start, peer_group)
