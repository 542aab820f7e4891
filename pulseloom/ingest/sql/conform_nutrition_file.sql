-- uses: csv_fields
SELECT
    record_id AS log_id,
    user_id,
    f[5] AS meal_type,
    f[7]::BIGINT AS calories,
    f[8]::BIGINT AS protein_g,
    f[9]::BIGINT AS carbs_g,
    f[10]::BIGINT AS fat_g,
    f[13]::BIGINT AS water_ml,
    NULL::DOUBLE AS nutrition_score,
    f[4]::TIMESTAMPTZ AS log_ts,
    f[11]::BIGINT AS sugar_g,
    f[12]::BIGINT AS fibre_g
FROM csv_fields
WHERE file_name = 'nutrition_logs.csv' AND status = 'loaded'
