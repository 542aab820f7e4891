-- uses: csv_fields, current_users
WITH exported AS (
    SELECT user_id, f FROM csv_fields WHERE file_name = 'users.csv' AND status = 'loaded'
)
SELECT
    user_id, CASE WHEN f IS NULL THEN 'stream' ELSE 'both' END AS origin,
    user_name, email, date_of_birth, gender, height_cm, weight_kg_start, resting_hr_baseline,
    goal_type, signup_ts, f[4] AS auth_provider, f[10] AS timezone, f[13] AS country_code
FROM current_users LEFT JOIN exported USING (user_id)
UNION ALL
SELECT
    user_id, 'file',
    f[2], f[3], f[5]::DATE, f[6], f[7]::DOUBLE, f[8]::DOUBLE, f[9]::BIGINT,
    f[11], f[12]::TIMESTAMPTZ, f[4], f[10], f[13]
FROM exported ANTI JOIN current_users USING (user_id)
