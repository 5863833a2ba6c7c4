-- Requests, distinct users and routes per route and 30-second bucket.
WITH r AS (SELECT CAST(floor(ts) AS BIGINT) AS t, user_id, route FROM api_requests),
a AS (SELECT min(t) AS t0 FROM r),
b AS (SELECT route, user_id, CAST(t0 + ((t - t0) // 30) * 30 + 15 AS BIGINT) AS interval_window_30_sec
      FROM r, a WHERE route IS NOT NULL)
SELECT route, interval_window_30_sec,
       CAST(count(*) AS BIGINT) AS user_id_size,
       CAST(count(DISTINCT user_id) AS BIGINT) AS user_id_nunique,
       CAST(count(*) AS BIGINT) AS route_size,
       CAST(count(DISTINCT route) AS BIGINT) AS route_nunique,
       CASE WHEN count(DISTINCT user_id) = 0 THEN NULL
            ELSE count(*)::DOUBLE / count(DISTINCT user_id) END AS requests_per_user
FROM b GROUP BY route, interval_window_30_sec
