-- uses: wire_users, wire_values
SELECT wire_users.*, [
    field.key
    FOR field IN map_entries(MAP {
        'date_of_birth': date_of_birth IS NULL,
        'height_cm': height_cm IS NULL,
        'weight_kg_start': weight_kg_start IS NULL,
        'resting_hr_baseline': resting_hr_baseline IS NULL,
        'signup_ts': signup_ts IS NULL,
        'time_available_minutes': time_available_minutes IS NULL,
        'calorie_target': calorie_target IS NULL
    })
    IF field.value AND f[field.key].text IS NOT NULL
] AS unreadable
FROM wire_users JOIN wire_values USING (seq)
WHERE stream_name = 'fitness:users'
