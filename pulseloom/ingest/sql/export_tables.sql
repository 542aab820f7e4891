WITH cells AS (
    SELECT 'users' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM users)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'devices', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM devices)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fitness_events', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fitness_events)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sleep_sessions', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sleep_sessions)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'nutrition_logs', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM nutrition_logs)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'feedback_events', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM feedback_events)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(nullif(cell, '')) AS missing_count,
    count(DISTINCT nullif(cell, '')) AS distinct_count,
    CASE WHEN data_type = 'VARCHAR' THEN coalesce(sum(length(cell)), 0)::BIGINT END AS char_count
FROM cells JOIN information_schema.columns USING (table_name, column_name)
GROUP BY table_name, column_name, data_type
