-- Missing values, dates after the snapshot's day and outliers of every panel column.
WITH loaded AS (
  SELECT * FROM account_snapshots
  WHERE coalesce(account_id, active_date, ftd_date, last_pos_open_date, last_logged_in, country, channel, first_instrument, CAST(eom_equity_copy AS VARCHAR), CAST(eom_equity_real_stocks AS VARCHAR), CAST(eom_equity_cfd_stocks AS VARCHAR), CAST(eom_equity_real_crypto AS VARCHAR), CAST(eom_equity_cfd_crypto AS VARCHAR), CAST(eom_equity_fx_comm_ind AS VARCHAR), CAST(eom_equity AS VARCHAR), CAST(amount_in_new_trades_copy AS VARCHAR), CAST(amount_in_new_trades_real_stocks AS VARCHAR), CAST(amount_in_new_trades_cfd_stocks AS VARCHAR), CAST(amount_in_new_trades_real_crypto AS VARCHAR), CAST(amount_in_new_trades_cfd_crypto AS VARCHAR), CAST(amount_in_new_trades_fx_comm_ind AS VARCHAR), CAST(amount_in_new_trades_total AS VARCHAR), CAST(new_trades_copy AS VARCHAR), CAST(new_trades_real_stocks AS VARCHAR), CAST(new_trades_cfd_stocks AS VARCHAR), CAST(new_trades_real_crypto AS VARCHAR), CAST(new_trades_cfd_crypto AS VARCHAR), CAST(new_trades_fx_comm_ind AS VARCHAR), CAST(new_trades_total AS VARCHAR), CAST(revenue_copy AS VARCHAR), CAST(revenue_real_stocks AS VARCHAR), CAST(revenue_cfd_stocks AS VARCHAR), CAST(revenue_real_crypto AS VARCHAR), CAST(revenue_cfd_crypto AS VARCHAR), CAST(revenue_fx_comm_ind AS VARCHAR), CAST(revenue_total AS VARCHAR)) IS NOT NULL),
dated AS (SELECT account_id, active_date, ftd_date, last_pos_open_date, last_logged_in, country, channel, first_instrument, active_date AS active_day FROM loaded),
texts AS (
  SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS missing,
         count(*) FILTER (WHERE left(v, 10) > active_day) AS ahead
  FROM (SELECT * FROM dated UNPIVOT INCLUDE NULLS (v FOR column_name IN ( account_id, active_date, ftd_date, last_pos_open_date, last_logged_in, country, channel, first_instrument))) GROUP BY column_name),
measured AS (SELECT eom_equity_copy, eom_equity_real_stocks, eom_equity_cfd_stocks, eom_equity_real_crypto, eom_equity_cfd_crypto, eom_equity_fx_comm_ind, eom_equity, amount_in_new_trades_copy, amount_in_new_trades_real_stocks, amount_in_new_trades_cfd_stocks, amount_in_new_trades_real_crypto, amount_in_new_trades_cfd_crypto, amount_in_new_trades_fx_comm_ind, amount_in_new_trades_total, new_trades_copy, new_trades_real_stocks, new_trades_cfd_stocks, new_trades_real_crypto, new_trades_cfd_crypto, new_trades_fx_comm_ind, new_trades_total, revenue_copy, revenue_real_stocks, revenue_cfd_stocks, revenue_real_crypto, revenue_cfd_crypto, revenue_fx_comm_ind, revenue_total FROM loaded),
numbers AS (
  SELECT column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v
  FROM (SELECT * FROM measured UNPIVOT INCLUDE NULLS (v FOR column_name IN ( eom_equity_copy, eom_equity_real_stocks, eom_equity_cfd_stocks, eom_equity_real_crypto, eom_equity_cfd_crypto, eom_equity_fx_comm_ind, eom_equity, amount_in_new_trades_copy, amount_in_new_trades_real_stocks, amount_in_new_trades_cfd_stocks, amount_in_new_trades_real_crypto, amount_in_new_trades_cfd_crypto, amount_in_new_trades_fx_comm_ind, amount_in_new_trades_total, new_trades_copy, new_trades_real_stocks, new_trades_cfd_stocks, new_trades_real_crypto, new_trades_cfd_crypto, new_trades_fx_comm_ind, new_trades_total, revenue_copy, revenue_real_stocks, revenue_cfd_stocks, revenue_real_crypto, revenue_cfd_crypto, revenue_fx_comm_ind, revenue_total)))),
moments AS (
  SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS missing,
         avg(v) FILTER (WHERE v <> 0) AS m, stddev_pop(v) FILTER (WHERE v <> 0) AS s,
         min(v) FILTER (WHERE v <> 0) AS lo, max(v) FILTER (WHERE v <> 0) AS hi
  FROM numbers GROUP BY column_name),
beyond AS (
  SELECT column_name, count(*) AS outliers FROM numbers JOIN moments USING (column_name)
  WHERE v <> 0 AND lo <> hi AND (v < m - 1.96 * s OR v > m + 1.96 * s) GROUP BY column_name)
SELECT column_name, rows, missing, missing / rows AS missing_share,
       CASE WHEN column_name IN ('ftd_date', 'last_pos_open_date', 'last_logged_in') THEN ahead END AS future_dates,
       CAST(NULL AS DOUBLE) AS nonzero_mean, CAST(NULL AS DOUBLE) AS nonzero_std, CAST(NULL AS BIGINT) AS outliers
FROM texts
UNION ALL
SELECT column_name, rows, missing, missing / rows, NULL, m, s, coalesce(outliers, 0)
FROM moments LEFT JOIN beyond USING (column_name)
