SELECT * EXCLUDE (seq)
FROM fitness_events
WHERE activity_type = 'running' AND NOT indoor
