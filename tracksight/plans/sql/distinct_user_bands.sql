-- Mean and 1.96-deviation control bands of distinct users per non-empty minute bucket, per route.
WITH r AS (SELECT CAST(floor(ts) AS BIGINT) AS t, route, user_id FROM api_requests),
a AS (SELECT min(t) AS t0 FROM r),
c AS (SELECT route, t0 + ((t - t0) // 60) * 60 + 30 AS b, count(DISTINCT user_id) AS n
      FROM r, a WHERE route IS NOT NULL GROUP BY route, b)
SELECT route, CAST(count(*) AS BIGINT) AS buckets, avg(n) AS mean_users,
       stddev_pop(n) AS sd_users,
       avg(n) - 1.96 * stddev_pop(n) AS lower_band, avg(n) + 1.96 * stddev_pop(n) AS upper_band
FROM c GROUP BY route
