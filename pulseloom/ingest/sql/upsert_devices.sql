-- uses: wire_devices
SELECT coalesce(nullif(device_id, ''), seq::VARCHAR) AS row_key, * EXCLUDE (is_stored)
FROM (SELECT *, true AS is_stored FROM devices UNION ALL SELECT *, false FROM wire_devices)
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY seq DESC, is_stored DESC) = 1
