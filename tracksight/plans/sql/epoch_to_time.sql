-- Whole epoch seconds of each request and the UTC instant they denote.
SELECT request_id, CAST(floor(ts) AS BIGINT) AS ts_sec,
       to_timestamp(CAST(floor(ts) AS BIGINT)) AS event_time
FROM api_requests
