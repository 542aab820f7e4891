-- uses: csv_fields
SELECT line_id, file_name, status, record_id, user_id
FROM csv_fields
