-- uses: action_reward
SELECT *, least(greatest(reward / sqrt(var_pop(running_return) OVER () + 1e-8), -10), 10) AS scaled_reward
FROM (
    SELECT user_id, step, reward, list_reduce(
        list(reward) OVER (PARTITION BY user_id, episode ORDER BY step),
        lambda earlier, this: this + 0.99 * earlier
    ) AS running_return
    FROM action_reward
)
