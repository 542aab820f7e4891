-- uses: agent_features
WITH long AS (
    UNPIVOT agent_features
    ON avg_hr, avg_step, exertion, sleep_quality, nutrition_score
    INTO NAME feature VALUE reading
), phased AS (
    SELECT feature, 'saved' AS phase,
        CASE WHEN event_ts < TIMESTAMPTZ '2026-02-14 00:00:00+00' THEN reading END AS reading
    FROM long
    UNION ALL
    SELECT feature, 'updated', reading FROM long
)
SELECT
    feature,
    phase,
    count(reading) AS row_count,
    avg(reading) AS mean_value,
    var_pop(reading) AS variance
FROM phased
GROUP BY feature, phase
