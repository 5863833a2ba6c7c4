-- Hours below the band of their route and hour of the day, silent hours included.
WITH log AS (SELECT route, CAST(floor(floor(ts) / 3600) AS BIGINT) AS hour FROM api_requests),
hours AS (SELECT unnest(range((SELECT min(hour) FROM log), (SELECT max(hour) FROM log) + 1)) AS hour),
counts AS (
  SELECT r.route, h.hour, coalesce(c.n, 0) AS requests
  FROM (SELECT DISTINCT route FROM log WHERE route IS NOT NULL) r CROSS JOIN hours h
  LEFT JOIN (SELECT route, hour, count(*) AS n FROM log GROUP BY ALL) c ON c.route = r.route AND c.hour = h.hour),
bands AS (
  SELECT *, avg(requests) OVER times AS expected,
         avg(requests) OVER times - 1.96 * stddev_pop(requests) OVER times AS lower_band
  FROM counts WINDOW times AS (PARTITION BY route, hour % 24))
SELECT route, to_timestamp(hour * 3600) AS hour_start, requests, expected, lower_band FROM bands WHERE requests < lower_band
