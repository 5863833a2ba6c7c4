-- Non-null count, distinct values and top value of each text attribute.
WITH loaded AS (
  SELECT account_id, CAST(strptime(active_date, '%Y-%m-%d') AS TIMESTAMP) AS active_date, CAST(strptime(ftd_date, '%Y-%m-%d') AS TIMESTAMP) AS ftd_date, CAST(strptime(last_pos_open_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS last_pos_open_date, CAST(strptime(last_logged_in, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS last_logged_in, country, channel, first_instrument, eom_equity_copy, eom_equity_real_stocks, eom_equity_cfd_stocks, eom_equity_real_crypto, eom_equity_cfd_crypto, eom_equity_fx_comm_ind, eom_equity, amount_in_new_trades_copy, amount_in_new_trades_real_stocks, amount_in_new_trades_cfd_stocks, amount_in_new_trades_real_crypto, amount_in_new_trades_cfd_crypto, amount_in_new_trades_fx_comm_ind, amount_in_new_trades_total, new_trades_copy, new_trades_real_stocks, new_trades_cfd_stocks, new_trades_real_crypto, new_trades_cfd_crypto, new_trades_fx_comm_ind, new_trades_total, revenue_copy, revenue_real_stocks, revenue_cfd_stocks, revenue_real_crypto, revenue_cfd_crypto, revenue_fx_comm_ind, revenue_total
  FROM account_snapshots
  WHERE account_id IS NOT NULL OR active_date IS NOT NULL OR ftd_date IS NOT NULL OR last_pos_open_date IS NOT NULL OR last_logged_in IS NOT NULL OR country IS NOT NULL OR channel IS NOT NULL OR first_instrument IS NOT NULL OR eom_equity_copy IS NOT NULL OR eom_equity_real_stocks IS NOT NULL OR eom_equity_cfd_stocks IS NOT NULL OR eom_equity_real_crypto IS NOT NULL OR eom_equity_cfd_crypto IS NOT NULL OR eom_equity_fx_comm_ind IS NOT NULL OR eom_equity IS NOT NULL OR amount_in_new_trades_copy IS NOT NULL OR amount_in_new_trades_real_stocks IS NOT NULL OR amount_in_new_trades_cfd_stocks IS NOT NULL OR amount_in_new_trades_real_crypto IS NOT NULL OR amount_in_new_trades_cfd_crypto IS NOT NULL OR amount_in_new_trades_fx_comm_ind IS NOT NULL OR amount_in_new_trades_total IS NOT NULL OR new_trades_copy IS NOT NULL OR new_trades_real_stocks IS NOT NULL OR new_trades_cfd_stocks IS NOT NULL OR new_trades_real_crypto IS NOT NULL OR new_trades_cfd_crypto IS NOT NULL OR new_trades_fx_comm_ind IS NOT NULL OR new_trades_total IS NOT NULL OR revenue_copy IS NOT NULL OR revenue_real_stocks IS NOT NULL OR revenue_cfd_stocks IS NOT NULL OR revenue_real_crypto IS NOT NULL OR revenue_cfd_crypto IS NOT NULL OR revenue_fx_comm_ind IS NOT NULL OR revenue_total IS NOT NULL),
long AS (
  SELECT 'country' AS column_name, country AS value FROM loaded WHERE country IS NOT NULL
  UNION ALL SELECT 'channel' AS column_name, channel AS value FROM loaded WHERE channel IS NOT NULL
  UNION ALL SELECT 'first_instrument' AS column_name, first_instrument AS value FROM loaded WHERE first_instrument IS NOT NULL),
counts AS (SELECT column_name, value, count(*) AS n FROM long GROUP BY column_name, value)
SELECT column_name, CAST(sum(n) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS distinct_values,
       arg_min(value, (-n, value)) AS top_value, CAST(max(n) AS BIGINT) AS top_freq
FROM counts GROUP BY column_name
