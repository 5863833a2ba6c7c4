-- Share of each starting cohort that is active, for every month since its start.
WITH panel AS (
  SELECT account_id, date_trunc('month', CAST(active_date AS DATE)) AS month, eom_equity FROM account_snapshots
  WHERE account_id IS NOT NULL AND active_date IS NOT NULL),
active AS (SELECT DISTINCT account_id, month FROM panel WHERE eom_equity >= 25 AND NOT isnan(eom_equity)),
starts AS (SELECT account_id, min(month) AS cohort_month FROM active GROUP BY account_id),
sizes AS (SELECT cohort_month, count(*) AS accounts FROM starts GROUP BY cohort_month),
grid AS (
  SELECT cohort_month, accounts, unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM panel)) + 1)) AS k FROM sizes),
kept AS (
  SELECT cohort_month, date_diff('month', cohort_month, month) AS k, count(*) AS retained
  FROM active JOIN starts USING (account_id) GROUP BY ALL)
SELECT CAST(cohort_month AS DATE) AS cohort_month, CAST(k AS INTEGER) AS months_since, accounts,
       coalesce(retained, 0) AS retained, coalesce(retained, 0) / accounts AS retention
FROM grid LEFT JOIN kept USING (cohort_month, k)
