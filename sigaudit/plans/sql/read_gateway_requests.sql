-- Gateway requests whose body is a JSON object with a non-empty verification_result array.
WITH b AS (
  SELECT request_id, received_at, body FROM gateway_requests
  WHERE json_valid(body) AND json_type(body) = 'OBJECT')
SELECT request_id, json_extract_string(body, '$.fileName') AS file_name,
       json_extract_string(body, '$.status') AS status,
       coalesce(TRY_CAST(json_extract_string(body, '$.timestamp') AS BIGINT), epoch_ms(received_at)) AS ts_ms,
       CAST(json_array_length(json_extract(body, '$.verification_result')) AS INTEGER) AS n_signatures
FROM b
WHERE json_type(json_extract(body, '$.verification_result')) = 'ARRAY'
  AND json_array_length(json_extract(body, '$.verification_result')) > 0
