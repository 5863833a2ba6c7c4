-- Each request's whole second and its 30-second bucket midpoint, anchored at the log's earliest second.
WITH r AS (SELECT request_id, CAST(floor(ts) AS BIGINT) AS ts_sec FROM api_requests),
a AS (SELECT min(ts_sec) AS t0 FROM r)
SELECT request_id, ts_sec,
       CAST(t0 + ((ts_sec - t0) // 30) * 30 + 15 AS BIGINT) AS interval_window_30_sec
FROM r, a
