-- Ten equal-width bins of the users' mean requests per active minute.
WITH r AS (SELECT CAST(floor(ts) AS BIGINT) AS t, user_id FROM api_requests),
a AS (SELECT min(t) AS t0 FROM r),
v AS (SELECT count(*)::DOUBLE / count(DISTINCT t0 + ((t - t0) // 60) * 60 + 30) AS x
      FROM r, a WHERE user_id IS NOT NULL GROUP BY user_id),
m AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
c AS (SELECT least(CAST(floor((x - lo) / ((hi - lo) / 10.0)) AS INTEGER) + 1, 10) AS bin, count(*) AS n
      FROM v, m GROUP BY bin),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11))
SELECT bins.bin, lo + (bins.bin - 1) * ((hi - lo) / 10.0) AS lower, lo + bins.bin * ((hi - lo) / 10.0) AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS users
FROM bins CROSS JOIN m LEFT JOIN c ON bins.bin = c.bin
