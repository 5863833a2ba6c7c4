-- The monthly history of the panel's smallest account id, labelled.
WITH loaded AS (
  SELECT account_id, CAST(strptime(active_date, '%Y-%m-%d') AS TIMESTAMP) AS active_date, CAST(strptime(ftd_date, '%Y-%m-%d') AS TIMESTAMP) AS ftd_date, CAST(strptime(last_pos_open_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS last_pos_open_date, CAST(strptime(last_logged_in, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS last_logged_in, country, channel, first_instrument, eom_equity_copy, eom_equity_real_stocks, eom_equity_cfd_stocks, eom_equity_real_crypto, eom_equity_cfd_crypto, eom_equity_fx_comm_ind, eom_equity, amount_in_new_trades_copy, amount_in_new_trades_real_stocks, amount_in_new_trades_cfd_stocks, amount_in_new_trades_real_crypto, amount_in_new_trades_cfd_crypto, amount_in_new_trades_fx_comm_ind, amount_in_new_trades_total, new_trades_copy, new_trades_real_stocks, new_trades_cfd_stocks, new_trades_real_crypto, new_trades_cfd_crypto, new_trades_fx_comm_ind, new_trades_total, revenue_copy, revenue_real_stocks, revenue_cfd_stocks, revenue_real_crypto, revenue_cfd_crypto, revenue_fx_comm_ind, revenue_total
  FROM account_snapshots
  WHERE account_id IS NOT NULL OR active_date IS NOT NULL OR ftd_date IS NOT NULL OR last_pos_open_date IS NOT NULL OR last_logged_in IS NOT NULL OR country IS NOT NULL OR channel IS NOT NULL OR first_instrument IS NOT NULL OR eom_equity_copy IS NOT NULL OR eom_equity_real_stocks IS NOT NULL OR eom_equity_cfd_stocks IS NOT NULL OR eom_equity_real_crypto IS NOT NULL OR eom_equity_cfd_crypto IS NOT NULL OR eom_equity_fx_comm_ind IS NOT NULL OR eom_equity IS NOT NULL OR amount_in_new_trades_copy IS NOT NULL OR amount_in_new_trades_real_stocks IS NOT NULL OR amount_in_new_trades_cfd_stocks IS NOT NULL OR amount_in_new_trades_real_crypto IS NOT NULL OR amount_in_new_trades_cfd_crypto IS NOT NULL OR amount_in_new_trades_fx_comm_ind IS NOT NULL OR amount_in_new_trades_total IS NOT NULL OR new_trades_copy IS NOT NULL OR new_trades_real_stocks IS NOT NULL OR new_trades_cfd_stocks IS NOT NULL OR new_trades_real_crypto IS NOT NULL OR new_trades_cfd_crypto IS NOT NULL OR new_trades_fx_comm_ind IS NOT NULL OR new_trades_total IS NOT NULL OR revenue_copy IS NOT NULL OR revenue_real_stocks IS NOT NULL OR revenue_cfd_stocks IS NOT NULL OR revenue_real_crypto IS NOT NULL OR revenue_cfd_crypto IS NOT NULL OR revenue_fx_comm_ind IS NOT NULL OR revenue_total IS NOT NULL)
SELECT account_id, active_date, eom_equity, next_eom_equity,
       CAST(CASE WHEN next_eom_equity IS NULL THEN NULL
                 WHEN eom_equity >= 25 AND next_eom_equity < 25 THEN 1
                 WHEN eom_equity < 25 AND next_eom_equity < 25 THEN -1
                 ELSE 0 END AS INTEGER) AS target
FROM (SELECT *, lead(eom_equity) OVER (PARTITION BY account_id ORDER BY active_date ASC NULLS FIRST, eom_equity_copy ASC NULLS FIRST, eom_equity_real_stocks ASC NULLS FIRST, eom_equity_cfd_stocks ASC NULLS FIRST, eom_equity_real_crypto ASC NULLS FIRST, eom_equity_cfd_crypto ASC NULLS FIRST, eom_equity_fx_comm_ind ASC NULLS FIRST, eom_equity ASC NULLS FIRST, amount_in_new_trades_copy ASC NULLS FIRST, amount_in_new_trades_real_stocks ASC NULLS FIRST, amount_in_new_trades_cfd_stocks ASC NULLS FIRST, amount_in_new_trades_real_crypto ASC NULLS FIRST, amount_in_new_trades_cfd_crypto ASC NULLS FIRST, amount_in_new_trades_fx_comm_ind ASC NULLS FIRST, amount_in_new_trades_total ASC NULLS FIRST, new_trades_copy ASC NULLS FIRST, new_trades_real_stocks ASC NULLS FIRST, new_trades_cfd_stocks ASC NULLS FIRST, new_trades_real_crypto ASC NULLS FIRST, new_trades_cfd_crypto ASC NULLS FIRST, new_trades_fx_comm_ind ASC NULLS FIRST, new_trades_total ASC NULLS FIRST, revenue_copy ASC NULLS FIRST, revenue_real_stocks ASC NULLS FIRST, revenue_cfd_stocks ASC NULLS FIRST, revenue_real_crypto ASC NULLS FIRST, revenue_cfd_crypto ASC NULLS FIRST, revenue_fx_comm_ind ASC NULLS FIRST, revenue_total ASC NULLS FIRST) AS next_eom_equity
      FROM loaded WHERE account_id = (SELECT min(account_id) FROM loaded))
