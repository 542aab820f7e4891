-- uses: user_context
-- The parts of each known user's prompts that depend on the user.
SELECT
    request_id,
    user_id,
    route,
    'User: age=' || coalesce(age::VARCHAR, 'None')
        || ', weight=' || coalesce(weight_kg::VARCHAR, 'None')
        || ', goal=' || goal
        || CASE route WHEN 'workout' THEN ', time/day=' || time_available || 'min' ELSE '' END
        || ', calories=' || coalesce(calorie_target::VARCHAR, 'None') AS profile_line,
    concat_ws(
        chr(10),
        CASE WHEN recent_soreness >= 3 THEN 'add more rest days' END,
        'include ' || nullif(favorite_activity, '')
    ) AS notes
FROM api_requests JOIN user_context USING (user_id)
WHERE route IN ('workout', 'nutrition')
