-- uses: facts_by_week
SELECT user_id, week_start, avg(energy) AS avg_energy, avg(perceived_exertion) AS avg_exertion
FROM facts_by_week
WHERE source = 'feedback'
GROUP BY ALL
