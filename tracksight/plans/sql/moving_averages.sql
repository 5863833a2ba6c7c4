-- Trailing averages over 3, 5 and 8 active buckets of each count, per route.
WITH s AS (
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
)
SELECT route, interval_window_30_sec, user_id_size, user_id_nunique, route_size, route_nunique,
       avg(user_id_size) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS pred_moving_ave_user_id_size_3,
       avg(user_id_size) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS pred_moving_ave_user_id_size_5,
       avg(user_id_size) OVER (w ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS pred_moving_ave_user_id_size_8,
       avg(user_id_nunique) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS pred_moving_ave_user_id_nunique_3,
       avg(user_id_nunique) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS pred_moving_ave_user_id_nunique_5,
       avg(user_id_nunique) OVER (w ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS pred_moving_ave_user_id_nunique_8,
       avg(route_size) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS pred_moving_ave_route_size_3,
       avg(route_size) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS pred_moving_ave_route_size_5,
       avg(route_size) OVER (w ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS pred_moving_ave_route_size_8,
       avg(route_nunique) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS pred_moving_ave_route_nunique_3,
       avg(route_nunique) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS pred_moving_ave_route_nunique_5,
       avg(route_nunique) OVER (w ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS pred_moving_ave_route_nunique_8
FROM s
WINDOW w AS (PARTITION BY route ORDER BY interval_window_30_sec)
