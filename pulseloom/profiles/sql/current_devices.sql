-- The newest version of each device that has an id.
SELECT *
FROM devices
WHERE device_id <> ''
QUALIFY seq = max(seq) OVER (PARTITION BY device_id)
