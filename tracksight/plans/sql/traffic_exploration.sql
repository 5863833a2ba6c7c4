-- Request and distinct-user control bands per route over the same minute buckets.
WITH r AS (SELECT CAST(floor(ts) AS BIGINT) AS t, route, user_id FROM api_requests),
a AS (SELECT min(t) AS t0 FROM r),
c AS (SELECT route, t0 + ((t - t0) // 60) * 60 + 30 AS b, count(*) AS n, count(DISTINCT user_id) AS u
      FROM r, a WHERE route IS NOT NULL GROUP BY route, b)
SELECT route, CAST(count(*) AS BIGINT) AS buckets,
       avg(n) AS mean_requests, stddev_pop(n) AS sd_requests,
       avg(n) - 1.96 * stddev_pop(n) AS request_lower, avg(n) + 1.96 * stddev_pop(n) AS request_upper,
       avg(u) AS mean_users, stddev_pop(u) AS sd_users,
       avg(u) - 1.96 * stddev_pop(u) AS user_lower, avg(u) + 1.96 * stddev_pop(u) AS user_upper
FROM c GROUP BY route
