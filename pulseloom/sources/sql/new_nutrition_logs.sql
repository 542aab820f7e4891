-- uses: wire_values
SELECT
    seq,
    f['log_id'].text AS log_id,
    f['user_id'].text AS user_id,
    f['meal_type'].text AS meal_type,
    f['calories'].int AS calories,
    f['protein_g'].int AS protein_g,
    f['carbs_g'].int AS carbs_g,
    f['fat_g'].int AS fat_g,
    f['water_ml'].int AS water_ml,
    f['nutrition_score'].real AS nutrition_score,
    f['log_ts'].time AS log_ts
FROM wire_values ANTI JOIN nutrition_logs USING (seq)
WHERE stream_name = 'fitness:nutrition'
