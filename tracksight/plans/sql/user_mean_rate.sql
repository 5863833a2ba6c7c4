-- Each user's requests, active minute buckets and mean requests per active bucket.
WITH r AS (SELECT CAST(floor(ts) AS BIGINT) AS t, user_id FROM api_requests),
a AS (SELECT min(t) AS t0 FROM r)
SELECT user_id, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT t0 + ((t - t0) // 60) * 60 + 30) AS BIGINT) AS active_buckets,
       count(*)::DOUBLE / count(DISTINCT t0 + ((t - t0) // 60) * 60 + 30) AS mean_rate
FROM r, a WHERE user_id IS NOT NULL GROUP BY user_id
