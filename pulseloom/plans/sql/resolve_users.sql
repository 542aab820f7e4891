-- uses: current_users
SELECT request_id, user_id, route, seq IS NOT NULL AS is_known, seq AS profile_seq
FROM api_requests LEFT JOIN current_users USING (user_id)
WHERE route IN ('workout', 'nutrition')
