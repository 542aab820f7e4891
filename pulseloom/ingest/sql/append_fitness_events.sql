-- uses: new_fitness_events
SELECT *, event_ts::DATE AS event_date
FROM new_fitness_events
