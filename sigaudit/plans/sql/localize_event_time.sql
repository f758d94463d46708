-- WIB wall-clock time, date, hour, stamp and date key of each accepted gateway request.
WITH r AS ({read_gateway_requests}),
w AS (SELECT request_id, make_timestamp(CAST(floor(ts_ms / 1000) AS BIGINT) * 1000000) + INTERVAL 7 HOUR AS t FROM r)
SELECT request_id, t AS wib_time, CAST(t AS DATE) AS wib_date, CAST(hour(t) AS INTEGER) AS wib_hour,
       strftime(t, '%Y%m%d%H%M%S') AS stamp, CAST(strftime(t, '%Y%m%d%H') AS BIGINT) AS date_key
FROM w
