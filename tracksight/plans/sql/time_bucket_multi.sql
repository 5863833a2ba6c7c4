-- Each request labelled with 10, 30, 60, 180 and 300 second buckets sharing one anchor.
WITH r AS (SELECT request_id, CAST(floor(ts) AS BIGINT) AS ts_sec FROM api_requests),
a AS (SELECT min(ts_sec) AS t0 FROM r)
SELECT request_id, ts_sec,
       CAST(t0 + ((ts_sec - t0) // 10) * 10 + 5 AS BIGINT) AS interval_window_10_sec,
       CAST(t0 + ((ts_sec - t0) // 30) * 30 + 15 AS BIGINT) AS interval_window_30_sec,
       CAST(t0 + ((ts_sec - t0) // 60) * 60 + 30 AS BIGINT) AS interval_window_60_sec,
       CAST(t0 + ((ts_sec - t0) // 180) * 180 + 90 AS BIGINT) AS interval_window_180_sec,
       CAST(t0 + ((ts_sec - t0) // 300) * 300 + 150 AS BIGINT) AS interval_window_300_sec
FROM r, a
