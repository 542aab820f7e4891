-- uses: agent_features
SELECT
    user_id,
    step,
    least(greatest(
        (COLUMNS('^(avg_.*|exertion|sleep_quality|nutrition_score)$')
            - avg(COLUMNS('^(avg_.*|exertion|sleep_quality|nutrition_score)$')) OVER ())
        / sqrt(var_pop(COLUMNS('^(avg_.*|exertion|sleep_quality|nutrition_score)$')) OVER () + 1e-8),
    -10), 10) AS 'z_\1'
FROM agent_features
