-- uses: agent_features
SELECT user_id, step, episode, (repeat([0], 150 - len(seen))::DOUBLE[] || seen)::FLOAT[] AS observation
FROM (
    SELECT *, flatten(
        list([avg_hr, avg_step, exertion, sleep_quality, nutrition_score])
        OVER (PARTITION BY user_id, episode ORDER BY step ROWS 29 PRECEDING)
    ) AS seen
    FROM agent_features
)
