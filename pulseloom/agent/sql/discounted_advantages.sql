-- uses: action_reward
WITH returns AS (
    SELECT *, list_reduce(
        list(reward) OVER (PARTITION BY user_id, episode ORDER BY step DESC),
        lambda later, this: this + 0.995 * later
    ) AS discounted_return
    FROM action_reward
), baselines AS (
    SELECT *, avg(discounted_return) OVER (PARTITION BY episode_step) AS baseline FROM returns
), residuals AS (
    SELECT
        *,
        reward + 0.995 * lead(baseline, 1, 0) OVER (PARTITION BY user_id, episode ORDER BY step)
            - baseline AS residual
    FROM baselines
)
SELECT user_id, step, episode, episode_step, discounted_return, baseline, list_reduce(
    list(residual) OVER (PARTITION BY user_id, episode ORDER BY step DESC),
    lambda later, this: this + 0.995 * 0.98 * later
) AS advantage
FROM residuals
