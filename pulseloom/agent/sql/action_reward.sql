-- uses: agent_features
WITH actions AS (
    SELECT user_id, step, delta_intensity, delta_duration
    FROM plan_updates
    WHERE delta_intensity IS NOT NULL AND delta_duration IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY user_id, step)
), steps AS (
    SELECT
        *,
        (exertion - lag(exertion, 1, 0) OVER in_episode)
            + (sleep_quality - lag(sleep_quality, 1, 0) OVER in_episode) AS improvement
    FROM agent_features
    WINDOW in_episode AS (PARTITION BY user_id, episode ORDER BY step)
)
SELECT
    user_id, step, episode, episode_step, delta_intensity, delta_duration, improvement,
    0.2 * improvement - 0.5 * sqrt(delta_intensity ** 2 + delta_duration ** 2) AS reward
FROM steps JOIN actions USING (user_id, step)
