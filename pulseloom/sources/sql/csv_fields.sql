-- Every CSV line with its status and its fields in the list f, where an empty field is null.
-- A layout's types are s for string, i for integer, d for double, D for date and t for time.
WITH layouts (file_name, id_field, user_field, types, header) AS (
    VALUES
    ('users.csv', 1, 1, 'ssssDsddissts',
        'user_id,user_name,email,auth_provider,date_of_birth,gender,height_cm,weight_kg_start,'
        || 'resting_hr_baseline,timezone,goal_type,signup_ts,country_code'),
    ('devices.csv', 1, 2, 'sssssittt',
        'device_id,user_id,device_type,model,firmware_version,battery_pct,first_seen_ts,'
        || 'last_seen_ts,last_sync_ts'),
    ('sleep_sessions.csv', 1, 2, 'sssttisid',
        'session_id,user_id,device_id,start_ts,end_ts,sleep_quality_score,sleep_stage_seq,'
        || 'avg_hr_bpm,efficiency_pct'),
    ('nutrition_logs.csv', 2, 3, 'ssstssiiiiiii',
        'meal_id,log_id,user_id,log_ts,meal_type,food_items,calories_kcal,protein_g,carbs_g,'
        || 'fat_g,sugar_g,fibre_g,water_ml'),
    ('feedback_events.csv', 1, 2, 'sstsiiiis',
        'feedback_id,user_id,event_ts,context,mood_level,energy_level,rpe_score,soreness_level,'
        || 'free_text')
), split AS (
    SELECT *, [
        nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
        FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS f
    FROM csv_lines LEFT JOIN layouts USING (file_name)
), checked AS (
    SELECT *, CASE
        WHEN header IS NULL OR coalesce(line_text, '') IN ('', header) THEN 'skipped'
        WHEN len(f) <> len(types) THEN 'field_count'
        WHEN list_contains([
            CASE types[i]
                WHEN 'i' THEN NOT regexp_full_match(f[i], '[+-]?\d+')
                WHEN 'd' THEN NOT coalesce(isfinite(try_cast(f[i] AS DOUBLE)), false)
                WHEN 'D' THEN try_cast(f[i] AS DATE) IS NULL
                WHEN 't' THEN try_cast(f[i] AS TIMESTAMPTZ) IS NULL
            END
            FOR i IN generate_series(1, len(f)) IF f[i] IS NOT NULL
        ], true) THEN 'bad_value'
        WHEN f[id_field] IS NULL OR f[user_field] IS NULL THEN 'no_key'
    END AS fault
    FROM split
)
SELECT
    line_id,
    file_name,
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN line_id = max(line_id) OVER (PARTITION BY file_name, fault, f[id_field]) THEN 'loaded'
        ELSE 'replaced'
    END AS status,
    CASE WHEN fault IS NULL THEN f[id_field] END AS record_id,
    CASE WHEN fault IS NULL THEN f[user_field] END AS user_id,
    f
FROM checked
