-- uses: current_devices
SELECT user_id, list(device_id ORDER BY device_id) AS device_ids, count(*) AS device_count
FROM current_devices
WHERE user_id IS NOT NULL
GROUP BY user_id
