-- uses: current_users
SELECT
    user_id,
    floor((DATE '2026-02-28' - date_of_birth) / 365)::BIGINT AS age,
    220 - age AS max_hr_estimate,
    weight_kg_start / (m * m) AS bmi,
    printf('%.1f', 25 * (m * m))::DOUBLE AS weight_at_bmi_25
FROM (SELECT *, CASE WHEN height_cm > 0 THEN height_cm / 100 END AS m FROM current_users)
