-- The newest version of each user that has an id.
SELECT *
FROM users
WHERE user_id <> ''
QUALIFY seq = max(seq) OVER (PARTITION BY user_id)
