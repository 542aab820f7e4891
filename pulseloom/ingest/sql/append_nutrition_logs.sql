-- uses: new_nutrition_logs
SELECT *, false AS appended FROM nutrition_logs
UNION ALL
SELECT *, true FROM new_nutrition_logs
