SELECT
    seq,
    log_id,
    user_id,
    CASE WHEN leftover < 0 THEN 0 ELSE leftover // 9 END AS derived_fat_g,
    coalesce(fat_g, derived_fat_g) AS filled_fat_g
FROM (SELECT *, calories - 4 * protein_g - 4 * carbs_g AS leftover FROM nutrition_logs)
