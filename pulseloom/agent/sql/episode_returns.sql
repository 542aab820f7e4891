-- uses: action_reward
SELECT
    user_id, step, episode, reward,
    sum(reward) OVER (PARTITION BY user_id, episode ORDER BY step) AS cumulative_reward,
    sum(reward) OVER (PARTITION BY user_id, episode) AS episode_return,
    count(*) OVER (PARTITION BY user_id, episode) AS rewarded_steps
FROM action_reward
