-- uses: wire_users
SELECT coalesce(nullif(user_id, ''), seq::VARCHAR) AS row_key, * EXCLUDE (is_stored)
FROM (SELECT *, true AS is_stored FROM users UNION ALL SELECT *, false FROM wire_users)
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY seq DESC, is_stored DESC) = 1
