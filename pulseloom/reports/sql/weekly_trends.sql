-- uses: weekly_summary
SELECT
    this.user_id,
    this.week_start,
    this.step_increment,
    this.step_increment - earlier.step_increment AS step_change,
    this.workout_count - earlier.workout_count AS workout_change,
    this.calories - earlier.calories AS calorie_change,
    step_change / nullif(earlier.step_increment, 0) AS step_growth,
    avg(this.step_increment) OVER four_weeks AS steps_4w,
    avg(nullif(this.avg_sleep_quality, 0)) OVER four_weeks AS sleep_quality_4w
FROM weekly_summary AS this
LEFT JOIN weekly_summary AS earlier
    ON earlier.user_id = this.user_id AND earlier.week_start = this.week_start - 7
WINDOW four_weeks AS (
    PARTITION BY this.user_id ORDER BY this.week_start RANGE INTERVAL 21 DAYS PRECEDING
)
