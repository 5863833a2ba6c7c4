-- The general feature set per route and 30-second bucket: counts, ratio, lags, differences, averages.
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
SELECT route, interval_window_30_sec, user_id_size, user_id_nunique, route_size, route_nunique, requests_per_user,
       lag(user_id_size, 1) OVER w AS user_id_size_lag_1,
       lag(user_id_size, 2) OVER w AS user_id_size_lag_2,
       lag(user_id_size, 3) OVER w AS user_id_size_lag_3,
       lag(user_id_size, 4) OVER w AS user_id_size_lag_4,
       lag(user_id_size, 5) OVER w AS user_id_size_lag_5,
       lag(user_id_size, 6) OVER w AS user_id_size_lag_6,
       lag(user_id_size, 7) OVER w AS user_id_size_lag_7,
       lag(user_id_size, 8) OVER w AS user_id_size_lag_8,
       lag(user_id_nunique, 1) OVER w AS user_id_nunique_lag_1,
       lag(user_id_nunique, 2) OVER w AS user_id_nunique_lag_2,
       lag(user_id_nunique, 3) OVER w AS user_id_nunique_lag_3,
       lag(user_id_nunique, 4) OVER w AS user_id_nunique_lag_4,
       lag(user_id_nunique, 5) OVER w AS user_id_nunique_lag_5,
       lag(user_id_nunique, 6) OVER w AS user_id_nunique_lag_6,
       lag(user_id_nunique, 7) OVER w AS user_id_nunique_lag_7,
       lag(user_id_nunique, 8) OVER w AS user_id_nunique_lag_8,
       lag(route_size, 1) OVER w AS route_size_lag_1,
       lag(route_size, 2) OVER w AS route_size_lag_2,
       lag(route_size, 3) OVER w AS route_size_lag_3,
       lag(route_size, 4) OVER w AS route_size_lag_4,
       lag(route_size, 5) OVER w AS route_size_lag_5,
       lag(route_size, 6) OVER w AS route_size_lag_6,
       lag(route_size, 7) OVER w AS route_size_lag_7,
       lag(route_size, 8) OVER w AS route_size_lag_8,
       lag(route_nunique, 1) OVER w AS route_nunique_lag_1,
       lag(route_nunique, 2) OVER w AS route_nunique_lag_2,
       lag(route_nunique, 3) OVER w AS route_nunique_lag_3,
       lag(route_nunique, 4) OVER w AS route_nunique_lag_4,
       lag(route_nunique, 5) OVER w AS route_nunique_lag_5,
       lag(route_nunique, 6) OVER w AS route_nunique_lag_6,
       lag(route_nunique, 7) OVER w AS route_nunique_lag_7,
       lag(route_nunique, 8) OVER w AS route_nunique_lag_8,
       user_id_size - lag(user_id_size, 1) OVER w AS diff_user_id_size_lag_1,
       user_id_size - lag(user_id_size, 2) OVER w AS diff_user_id_size_lag_2,
       user_id_size - lag(user_id_size, 3) OVER w AS diff_user_id_size_lag_3,
       user_id_size - lag(user_id_size, 4) OVER w AS diff_user_id_size_lag_4,
       user_id_size - lag(user_id_size, 5) OVER w AS diff_user_id_size_lag_5,
       user_id_size - lag(user_id_size, 6) OVER w AS diff_user_id_size_lag_6,
       user_id_size - lag(user_id_size, 7) OVER w AS diff_user_id_size_lag_7,
       user_id_size - lag(user_id_size, 8) OVER w AS diff_user_id_size_lag_8,
       user_id_nunique - lag(user_id_nunique, 1) OVER w AS diff_user_id_nunique_lag_1,
       user_id_nunique - lag(user_id_nunique, 2) OVER w AS diff_user_id_nunique_lag_2,
       user_id_nunique - lag(user_id_nunique, 3) OVER w AS diff_user_id_nunique_lag_3,
       user_id_nunique - lag(user_id_nunique, 4) OVER w AS diff_user_id_nunique_lag_4,
       user_id_nunique - lag(user_id_nunique, 5) OVER w AS diff_user_id_nunique_lag_5,
       user_id_nunique - lag(user_id_nunique, 6) OVER w AS diff_user_id_nunique_lag_6,
       user_id_nunique - lag(user_id_nunique, 7) OVER w AS diff_user_id_nunique_lag_7,
       user_id_nunique - lag(user_id_nunique, 8) OVER w AS diff_user_id_nunique_lag_8,
       route_size - lag(route_size, 1) OVER w AS diff_route_size_lag_1,
       route_size - lag(route_size, 2) OVER w AS diff_route_size_lag_2,
       route_size - lag(route_size, 3) OVER w AS diff_route_size_lag_3,
       route_size - lag(route_size, 4) OVER w AS diff_route_size_lag_4,
       route_size - lag(route_size, 5) OVER w AS diff_route_size_lag_5,
       route_size - lag(route_size, 6) OVER w AS diff_route_size_lag_6,
       route_size - lag(route_size, 7) OVER w AS diff_route_size_lag_7,
       route_size - lag(route_size, 8) OVER w AS diff_route_size_lag_8,
       route_nunique - lag(route_nunique, 1) OVER w AS diff_route_nunique_lag_1,
       route_nunique - lag(route_nunique, 2) OVER w AS diff_route_nunique_lag_2,
       route_nunique - lag(route_nunique, 3) OVER w AS diff_route_nunique_lag_3,
       route_nunique - lag(route_nunique, 4) OVER w AS diff_route_nunique_lag_4,
       route_nunique - lag(route_nunique, 5) OVER w AS diff_route_nunique_lag_5,
       route_nunique - lag(route_nunique, 6) OVER w AS diff_route_nunique_lag_6,
       route_nunique - lag(route_nunique, 7) OVER w AS diff_route_nunique_lag_7,
       route_nunique - lag(route_nunique, 8) OVER w AS diff_route_nunique_lag_8,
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
