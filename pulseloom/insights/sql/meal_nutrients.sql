-- uses: csv_fields
WITH meals AS (
    SELECT record_id AS log_id, user_id, try_cast(f[6] AS JSON) -> '$[*]' AS items, f[7] AS logged
    FROM csv_fields
    WHERE file_name = 'nutrition_logs.csv' AND status = 'loaded'
), matched AS (
    SELECT log_id, foods.*, coalesce(try_cast(item ->> 'qty' AS BIGINT), 1) AS qty
    FROM (SELECT log_id, unnest(items) AS item FROM meals)
    JOIN foods ON food_name = (item ->> 'name')
    WHERE coalesce(json_type(item, '$.qty'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
)
SELECT
    log_id,
    user_id,
    coalesce(len(items), 0) AS item_count,
    count(qty) AS matched_count,
    sum(qty * COLUMNS('^calories$|_g$|_ml$'))::BIGINT,
    logged::BIGINT AS logged_calories
FROM meals LEFT JOIN matched USING (log_id)
GROUP BY ALL
