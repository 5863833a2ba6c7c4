-- The panel without repeats, dates yet to come removed and missing amounts filled from related or earlier values.
WITH loaded AS (
  SELECT account_id, CAST(strptime(active_date, '%Y-%m-%d') AS TIMESTAMP) AS active_date, CAST(strptime(ftd_date, '%Y-%m-%d') AS TIMESTAMP) AS ftd_date, CAST(strptime(last_pos_open_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS last_pos_open_date, CAST(strptime(last_logged_in, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS last_logged_in, country, channel, first_instrument, eom_equity_copy, eom_equity_real_stocks, eom_equity_cfd_stocks, eom_equity_real_crypto, eom_equity_cfd_crypto, eom_equity_fx_comm_ind, eom_equity, amount_in_new_trades_copy, amount_in_new_trades_real_stocks, amount_in_new_trades_cfd_stocks, amount_in_new_trades_real_crypto, amount_in_new_trades_cfd_crypto, amount_in_new_trades_fx_comm_ind, amount_in_new_trades_total, new_trades_copy, new_trades_real_stocks, new_trades_cfd_stocks, new_trades_real_crypto, new_trades_cfd_crypto, new_trades_fx_comm_ind, new_trades_total, revenue_copy, revenue_real_stocks, revenue_cfd_stocks, revenue_real_crypto, revenue_cfd_crypto, revenue_fx_comm_ind, revenue_total
  FROM account_snapshots
  WHERE coalesce(account_id, active_date, ftd_date, last_pos_open_date, last_logged_in, country, channel, first_instrument, CAST(eom_equity_copy AS VARCHAR), CAST(eom_equity_real_stocks AS VARCHAR), CAST(eom_equity_cfd_stocks AS VARCHAR), CAST(eom_equity_real_crypto AS VARCHAR), CAST(eom_equity_cfd_crypto AS VARCHAR), CAST(eom_equity_fx_comm_ind AS VARCHAR), CAST(eom_equity AS VARCHAR), CAST(amount_in_new_trades_copy AS VARCHAR), CAST(amount_in_new_trades_real_stocks AS VARCHAR), CAST(amount_in_new_trades_cfd_stocks AS VARCHAR), CAST(amount_in_new_trades_real_crypto AS VARCHAR), CAST(amount_in_new_trades_cfd_crypto AS VARCHAR), CAST(amount_in_new_trades_fx_comm_ind AS VARCHAR), CAST(amount_in_new_trades_total AS VARCHAR), CAST(new_trades_copy AS VARCHAR), CAST(new_trades_real_stocks AS VARCHAR), CAST(new_trades_cfd_stocks AS VARCHAR), CAST(new_trades_real_crypto AS VARCHAR), CAST(new_trades_cfd_crypto AS VARCHAR), CAST(new_trades_fx_comm_ind AS VARCHAR), CAST(new_trades_total AS VARCHAR), CAST(revenue_copy AS VARCHAR), CAST(revenue_real_stocks AS VARCHAR), CAST(revenue_cfd_stocks AS VARCHAR), CAST(revenue_real_crypto AS VARCHAR), CAST(revenue_cfd_crypto AS VARCHAR), CAST(revenue_fx_comm_ind AS VARCHAR), CAST(revenue_total AS VARCHAR)) IS NOT NULL),
rows AS (SELECT DISTINCT * REPLACE (CASE WHEN isnan(eom_equity_copy) THEN NULL ELSE eom_equity_copy END AS eom_equity_copy, CASE WHEN isnan(eom_equity_real_stocks) THEN NULL ELSE eom_equity_real_stocks END AS eom_equity_real_stocks, CASE WHEN isnan(eom_equity_cfd_stocks) THEN NULL ELSE eom_equity_cfd_stocks END AS eom_equity_cfd_stocks, CASE WHEN isnan(eom_equity_real_crypto) THEN NULL ELSE eom_equity_real_crypto END AS eom_equity_real_crypto, CASE WHEN isnan(eom_equity_cfd_crypto) THEN NULL ELSE eom_equity_cfd_crypto END AS eom_equity_cfd_crypto, CASE WHEN isnan(eom_equity_fx_comm_ind) THEN NULL ELSE eom_equity_fx_comm_ind END AS eom_equity_fx_comm_ind, CASE WHEN isnan(eom_equity) THEN NULL ELSE eom_equity END AS eom_equity, CASE WHEN isnan(amount_in_new_trades_copy) THEN NULL ELSE amount_in_new_trades_copy END AS amount_in_new_trades_copy, CASE WHEN isnan(amount_in_new_trades_real_stocks) THEN NULL ELSE amount_in_new_trades_real_stocks END AS amount_in_new_trades_real_stocks, CASE WHEN isnan(amount_in_new_trades_cfd_stocks) THEN NULL ELSE amount_in_new_trades_cfd_stocks END AS amount_in_new_trades_cfd_stocks, CASE WHEN isnan(amount_in_new_trades_real_crypto) THEN NULL ELSE amount_in_new_trades_real_crypto END AS amount_in_new_trades_real_crypto, CASE WHEN isnan(amount_in_new_trades_cfd_crypto) THEN NULL ELSE amount_in_new_trades_cfd_crypto END AS amount_in_new_trades_cfd_crypto, CASE WHEN isnan(amount_in_new_trades_fx_comm_ind) THEN NULL ELSE amount_in_new_trades_fx_comm_ind END AS amount_in_new_trades_fx_comm_ind, CASE WHEN isnan(amount_in_new_trades_total) THEN NULL ELSE amount_in_new_trades_total END AS amount_in_new_trades_total, CASE WHEN isnan(new_trades_copy) THEN NULL ELSE new_trades_copy END AS new_trades_copy, CASE WHEN isnan(new_trades_real_stocks) THEN NULL ELSE new_trades_real_stocks END AS new_trades_real_stocks, CASE WHEN isnan(new_trades_cfd_stocks) THEN NULL ELSE new_trades_cfd_stocks END AS new_trades_cfd_stocks, CASE WHEN isnan(new_trades_real_crypto) THEN NULL ELSE new_trades_real_crypto END AS new_trades_real_crypto, CASE WHEN isnan(new_trades_cfd_crypto) THEN NULL ELSE new_trades_cfd_crypto END AS new_trades_cfd_crypto, CASE WHEN isnan(new_trades_fx_comm_ind) THEN NULL ELSE new_trades_fx_comm_ind END AS new_trades_fx_comm_ind, CASE WHEN isnan(new_trades_total) THEN NULL ELSE new_trades_total END AS new_trades_total, CASE WHEN isnan(revenue_copy) THEN NULL ELSE revenue_copy END AS revenue_copy, CASE WHEN isnan(revenue_real_stocks) THEN NULL ELSE revenue_real_stocks END AS revenue_real_stocks, CASE WHEN isnan(revenue_cfd_stocks) THEN NULL ELSE revenue_cfd_stocks END AS revenue_cfd_stocks, CASE WHEN isnan(revenue_real_crypto) THEN NULL ELSE revenue_real_crypto END AS revenue_real_crypto, CASE WHEN isnan(revenue_cfd_crypto) THEN NULL ELSE revenue_cfd_crypto END AS revenue_cfd_crypto, CASE WHEN isnan(revenue_fx_comm_ind) THEN NULL ELSE revenue_fx_comm_ind END AS revenue_fx_comm_ind, CASE WHEN isnan(revenue_total) THEN NULL ELSE revenue_total END AS revenue_total) FROM loaded),
repaired AS (SELECT account_id, active_date, CASE WHEN CAST(ftd_date AS DATE) > CAST(active_date AS DATE) THEN NULL ELSE ftd_date END AS ftd_date, CASE WHEN CAST(last_pos_open_date AS DATE) > CAST(active_date AS DATE) THEN NULL ELSE last_pos_open_date END AS last_pos_open_date, CASE WHEN CAST(last_logged_in AS DATE) > CAST(active_date AS DATE) THEN NULL ELSE last_logged_in END AS last_logged_in, country, channel, first_instrument, coalesce(eom_equity_copy, CASE WHEN account_id IS NOT NULL THEN (SELECT max(e.eom_equity_copy) FROM rows e WHERE e.account_id = r.account_id AND e.active_date = (SELECT max(d.active_date) FROM rows d WHERE d.account_id = r.account_id AND d.active_date < r.active_date AND d.eom_equity_copy IS NOT NULL)) END) AS eom_equity_copy, coalesce(eom_equity_real_stocks, CASE WHEN account_id IS NOT NULL THEN (SELECT max(e.eom_equity_real_stocks) FROM rows e WHERE e.account_id = r.account_id AND e.active_date = (SELECT max(d.active_date) FROM rows d WHERE d.account_id = r.account_id AND d.active_date < r.active_date AND d.eom_equity_real_stocks IS NOT NULL)) END) AS eom_equity_real_stocks, coalesce(eom_equity_cfd_stocks, CASE WHEN account_id IS NOT NULL THEN (SELECT max(e.eom_equity_cfd_stocks) FROM rows e WHERE e.account_id = r.account_id AND e.active_date = (SELECT max(d.active_date) FROM rows d WHERE d.account_id = r.account_id AND d.active_date < r.active_date AND d.eom_equity_cfd_stocks IS NOT NULL)) END) AS eom_equity_cfd_stocks, coalesce(eom_equity_real_crypto, CASE WHEN account_id IS NOT NULL THEN (SELECT max(e.eom_equity_real_crypto) FROM rows e WHERE e.account_id = r.account_id AND e.active_date = (SELECT max(d.active_date) FROM rows d WHERE d.account_id = r.account_id AND d.active_date < r.active_date AND d.eom_equity_real_crypto IS NOT NULL)) END) AS eom_equity_real_crypto, coalesce(eom_equity_cfd_crypto, CASE WHEN account_id IS NOT NULL THEN (SELECT max(e.eom_equity_cfd_crypto) FROM rows e WHERE e.account_id = r.account_id AND e.active_date = (SELECT max(d.active_date) FROM rows d WHERE d.account_id = r.account_id AND d.active_date < r.active_date AND d.eom_equity_cfd_crypto IS NOT NULL)) END) AS eom_equity_cfd_crypto, coalesce(eom_equity_fx_comm_ind, CASE WHEN account_id IS NOT NULL THEN (SELECT max(e.eom_equity_fx_comm_ind) FROM rows e WHERE e.account_id = r.account_id AND e.active_date = (SELECT max(d.active_date) FROM rows d WHERE d.account_id = r.account_id AND d.active_date < r.active_date AND d.eom_equity_fx_comm_ind IS NOT NULL)) END) AS eom_equity_fx_comm_ind, coalesce(eom_equity, CASE WHEN account_id IS NOT NULL THEN (SELECT max(e.eom_equity) FROM rows e WHERE e.account_id = r.account_id AND e.active_date = (SELECT max(d.active_date) FROM rows d WHERE d.account_id = r.account_id AND d.active_date < r.active_date AND d.eom_equity IS NOT NULL)) END) AS eom_equity, coalesce(amount_in_new_trades_copy, CASE WHEN round(amount_in_new_trades_total - (amount_in_new_trades_real_stocks + amount_in_new_trades_cfd_stocks + amount_in_new_trades_real_crypto + amount_in_new_trades_cfd_crypto + amount_in_new_trades_fx_comm_ind), 2) >= 0 THEN round(amount_in_new_trades_total - (amount_in_new_trades_real_stocks + amount_in_new_trades_cfd_stocks + amount_in_new_trades_real_crypto + amount_in_new_trades_cfd_crypto + amount_in_new_trades_fx_comm_ind), 2) END) AS amount_in_new_trades_copy, coalesce(amount_in_new_trades_real_stocks, CASE WHEN round(amount_in_new_trades_total - (amount_in_new_trades_copy + amount_in_new_trades_cfd_stocks + amount_in_new_trades_real_crypto + amount_in_new_trades_cfd_crypto + amount_in_new_trades_fx_comm_ind), 2) >= 0 THEN round(amount_in_new_trades_total - (amount_in_new_trades_copy + amount_in_new_trades_cfd_stocks + amount_in_new_trades_real_crypto + amount_in_new_trades_cfd_crypto + amount_in_new_trades_fx_comm_ind), 2) END) AS amount_in_new_trades_real_stocks, coalesce(amount_in_new_trades_cfd_stocks, CASE WHEN round(amount_in_new_trades_total - (amount_in_new_trades_copy + amount_in_new_trades_real_stocks + amount_in_new_trades_real_crypto + amount_in_new_trades_cfd_crypto + amount_in_new_trades_fx_comm_ind), 2) >= 0 THEN round(amount_in_new_trades_total - (amount_in_new_trades_copy + amount_in_new_trades_real_stocks + amount_in_new_trades_real_crypto + amount_in_new_trades_cfd_crypto + amount_in_new_trades_fx_comm_ind), 2) END) AS amount_in_new_trades_cfd_stocks, coalesce(amount_in_new_trades_real_crypto, CASE WHEN round(amount_in_new_trades_total - (amount_in_new_trades_copy + amount_in_new_trades_real_stocks + amount_in_new_trades_cfd_stocks + amount_in_new_trades_cfd_crypto + amount_in_new_trades_fx_comm_ind), 2) >= 0 THEN round(amount_in_new_trades_total - (amount_in_new_trades_copy + amount_in_new_trades_real_stocks + amount_in_new_trades_cfd_stocks + amount_in_new_trades_cfd_crypto + amount_in_new_trades_fx_comm_ind), 2) END) AS amount_in_new_trades_real_crypto, coalesce(amount_in_new_trades_cfd_crypto, CASE WHEN round(amount_in_new_trades_total - (amount_in_new_trades_copy + amount_in_new_trades_real_stocks + amount_in_new_trades_cfd_stocks + amount_in_new_trades_real_crypto + amount_in_new_trades_fx_comm_ind), 2) >= 0 THEN round(amount_in_new_trades_total - (amount_in_new_trades_copy + amount_in_new_trades_real_stocks + amount_in_new_trades_cfd_stocks + amount_in_new_trades_real_crypto + amount_in_new_trades_fx_comm_ind), 2) END) AS amount_in_new_trades_cfd_crypto, coalesce(amount_in_new_trades_fx_comm_ind, CASE WHEN round(amount_in_new_trades_total - (amount_in_new_trades_copy + amount_in_new_trades_real_stocks + amount_in_new_trades_cfd_stocks + amount_in_new_trades_real_crypto + amount_in_new_trades_cfd_crypto), 2) >= 0 THEN round(amount_in_new_trades_total - (amount_in_new_trades_copy + amount_in_new_trades_real_stocks + amount_in_new_trades_cfd_stocks + amount_in_new_trades_real_crypto + amount_in_new_trades_cfd_crypto), 2) END) AS amount_in_new_trades_fx_comm_ind, coalesce(amount_in_new_trades_total, CASE WHEN round(amount_in_new_trades_copy + amount_in_new_trades_real_stocks + amount_in_new_trades_cfd_stocks + amount_in_new_trades_real_crypto + amount_in_new_trades_cfd_crypto + amount_in_new_trades_fx_comm_ind, 2) >= 0 THEN round(amount_in_new_trades_copy + amount_in_new_trades_real_stocks + amount_in_new_trades_cfd_stocks + amount_in_new_trades_real_crypto + amount_in_new_trades_cfd_crypto + amount_in_new_trades_fx_comm_ind, 2) END) AS amount_in_new_trades_total, coalesce(new_trades_copy, CASE WHEN round(new_trades_total - (new_trades_real_stocks + new_trades_cfd_stocks + new_trades_real_crypto + new_trades_cfd_crypto + new_trades_fx_comm_ind), 2) >= 0 THEN round(new_trades_total - (new_trades_real_stocks + new_trades_cfd_stocks + new_trades_real_crypto + new_trades_cfd_crypto + new_trades_fx_comm_ind), 2) END) AS new_trades_copy, coalesce(new_trades_real_stocks, CASE WHEN round(new_trades_total - (new_trades_copy + new_trades_cfd_stocks + new_trades_real_crypto + new_trades_cfd_crypto + new_trades_fx_comm_ind), 2) >= 0 THEN round(new_trades_total - (new_trades_copy + new_trades_cfd_stocks + new_trades_real_crypto + new_trades_cfd_crypto + new_trades_fx_comm_ind), 2) END) AS new_trades_real_stocks, coalesce(new_trades_cfd_stocks, CASE WHEN round(new_trades_total - (new_trades_copy + new_trades_real_stocks + new_trades_real_crypto + new_trades_cfd_crypto + new_trades_fx_comm_ind), 2) >= 0 THEN round(new_trades_total - (new_trades_copy + new_trades_real_stocks + new_trades_real_crypto + new_trades_cfd_crypto + new_trades_fx_comm_ind), 2) END) AS new_trades_cfd_stocks, coalesce(new_trades_real_crypto, CASE WHEN round(new_trades_total - (new_trades_copy + new_trades_real_stocks + new_trades_cfd_stocks + new_trades_cfd_crypto + new_trades_fx_comm_ind), 2) >= 0 THEN round(new_trades_total - (new_trades_copy + new_trades_real_stocks + new_trades_cfd_stocks + new_trades_cfd_crypto + new_trades_fx_comm_ind), 2) END) AS new_trades_real_crypto, coalesce(new_trades_cfd_crypto, CASE WHEN round(new_trades_total - (new_trades_copy + new_trades_real_stocks + new_trades_cfd_stocks + new_trades_real_crypto + new_trades_fx_comm_ind), 2) >= 0 THEN round(new_trades_total - (new_trades_copy + new_trades_real_stocks + new_trades_cfd_stocks + new_trades_real_crypto + new_trades_fx_comm_ind), 2) END) AS new_trades_cfd_crypto, coalesce(new_trades_fx_comm_ind, CASE WHEN round(new_trades_total - (new_trades_copy + new_trades_real_stocks + new_trades_cfd_stocks + new_trades_real_crypto + new_trades_cfd_crypto), 2) >= 0 THEN round(new_trades_total - (new_trades_copy + new_trades_real_stocks + new_trades_cfd_stocks + new_trades_real_crypto + new_trades_cfd_crypto), 2) END) AS new_trades_fx_comm_ind, coalesce(new_trades_total, CASE WHEN round(new_trades_copy + new_trades_real_stocks + new_trades_cfd_stocks + new_trades_real_crypto + new_trades_cfd_crypto + new_trades_fx_comm_ind, 2) >= 0 THEN round(new_trades_copy + new_trades_real_stocks + new_trades_cfd_stocks + new_trades_real_crypto + new_trades_cfd_crypto + new_trades_fx_comm_ind, 2) END) AS new_trades_total, coalesce(revenue_copy, round(revenue_total - (revenue_real_stocks + revenue_cfd_stocks + revenue_real_crypto + revenue_cfd_crypto + revenue_fx_comm_ind), 2)) AS revenue_copy, coalesce(revenue_real_stocks, round(revenue_total - (revenue_copy + revenue_cfd_stocks + revenue_real_crypto + revenue_cfd_crypto + revenue_fx_comm_ind), 2)) AS revenue_real_stocks, coalesce(revenue_cfd_stocks, round(revenue_total - (revenue_copy + revenue_real_stocks + revenue_real_crypto + revenue_cfd_crypto + revenue_fx_comm_ind), 2)) AS revenue_cfd_stocks, coalesce(revenue_real_crypto, round(revenue_total - (revenue_copy + revenue_real_stocks + revenue_cfd_stocks + revenue_cfd_crypto + revenue_fx_comm_ind), 2)) AS revenue_real_crypto, coalesce(revenue_cfd_crypto, round(revenue_total - (revenue_copy + revenue_real_stocks + revenue_cfd_stocks + revenue_real_crypto + revenue_fx_comm_ind), 2)) AS revenue_cfd_crypto, coalesce(revenue_fx_comm_ind, round(revenue_total - (revenue_copy + revenue_real_stocks + revenue_cfd_stocks + revenue_real_crypto + revenue_cfd_crypto), 2)) AS revenue_fx_comm_ind, coalesce(revenue_total, round(revenue_copy + revenue_real_stocks + revenue_cfd_stocks + revenue_real_crypto + revenue_cfd_crypto + revenue_fx_comm_ind, 2)) AS revenue_total, ftd_date AS old_ftd_date, last_pos_open_date AS old_last_pos_open_date, last_logged_in AS old_last_logged_in, amount_in_new_trades_copy AS old_amount_in_new_trades_copy, amount_in_new_trades_real_stocks AS old_amount_in_new_trades_real_stocks, amount_in_new_trades_cfd_stocks AS old_amount_in_new_trades_cfd_stocks, amount_in_new_trades_real_crypto AS old_amount_in_new_trades_real_crypto, amount_in_new_trades_cfd_crypto AS old_amount_in_new_trades_cfd_crypto, amount_in_new_trades_fx_comm_ind AS old_amount_in_new_trades_fx_comm_ind, amount_in_new_trades_total AS old_amount_in_new_trades_total, new_trades_copy AS old_new_trades_copy, new_trades_real_stocks AS old_new_trades_real_stocks, new_trades_cfd_stocks AS old_new_trades_cfd_stocks, new_trades_real_crypto AS old_new_trades_real_crypto, new_trades_cfd_crypto AS old_new_trades_cfd_crypto, new_trades_fx_comm_ind AS old_new_trades_fx_comm_ind, new_trades_total AS old_new_trades_total, revenue_copy AS old_revenue_copy, revenue_real_stocks AS old_revenue_real_stocks, revenue_cfd_stocks AS old_revenue_cfd_stocks, revenue_real_crypto AS old_revenue_real_crypto, revenue_cfd_crypto AS old_revenue_cfd_crypto, revenue_fx_comm_ind AS old_revenue_fx_comm_ind, revenue_total AS old_revenue_total, eom_equity_copy AS old_eom_equity_copy, eom_equity_real_stocks AS old_eom_equity_real_stocks, eom_equity_cfd_stocks AS old_eom_equity_cfd_stocks, eom_equity_real_crypto AS old_eom_equity_real_crypto, eom_equity_cfd_crypto AS old_eom_equity_cfd_crypto, eom_equity_fx_comm_ind AS old_eom_equity_fx_comm_ind, eom_equity AS old_eom_equity FROM rows r)
SELECT account_id, active_date, ftd_date, last_pos_open_date, last_logged_in, country, channel, first_instrument, eom_equity_copy, eom_equity_real_stocks, eom_equity_cfd_stocks, eom_equity_real_crypto, eom_equity_cfd_crypto, eom_equity_fx_comm_ind, eom_equity, amount_in_new_trades_copy, amount_in_new_trades_real_stocks, amount_in_new_trades_cfd_stocks, amount_in_new_trades_real_crypto, amount_in_new_trades_cfd_crypto, amount_in_new_trades_fx_comm_ind, amount_in_new_trades_total, new_trades_copy, new_trades_real_stocks, new_trades_cfd_stocks, new_trades_real_crypto, new_trades_cfd_crypto, new_trades_fx_comm_ind, new_trades_total, revenue_copy, revenue_real_stocks, revenue_cfd_stocks, revenue_real_crypto, revenue_cfd_crypto, revenue_fx_comm_ind, revenue_total, CAST(ftd_date IS DISTINCT FROM old_ftd_date AS INTEGER) + CAST(last_pos_open_date IS DISTINCT FROM old_last_pos_open_date AS INTEGER) + CAST(last_logged_in IS DISTINCT FROM old_last_logged_in AS INTEGER) + CAST(amount_in_new_trades_copy IS DISTINCT FROM old_amount_in_new_trades_copy AS INTEGER) + CAST(amount_in_new_trades_real_stocks IS DISTINCT FROM old_amount_in_new_trades_real_stocks AS INTEGER) + CAST(amount_in_new_trades_cfd_stocks IS DISTINCT FROM old_amount_in_new_trades_cfd_stocks AS INTEGER) + CAST(amount_in_new_trades_real_crypto IS DISTINCT FROM old_amount_in_new_trades_real_crypto AS INTEGER) + CAST(amount_in_new_trades_cfd_crypto IS DISTINCT FROM old_amount_in_new_trades_cfd_crypto AS INTEGER) + CAST(amount_in_new_trades_fx_comm_ind IS DISTINCT FROM old_amount_in_new_trades_fx_comm_ind AS INTEGER) + CAST(amount_in_new_trades_total IS DISTINCT FROM old_amount_in_new_trades_total AS INTEGER) + CAST(new_trades_copy IS DISTINCT FROM old_new_trades_copy AS INTEGER) + CAST(new_trades_real_stocks IS DISTINCT FROM old_new_trades_real_stocks AS INTEGER) + CAST(new_trades_cfd_stocks IS DISTINCT FROM old_new_trades_cfd_stocks AS INTEGER) + CAST(new_trades_real_crypto IS DISTINCT FROM old_new_trades_real_crypto AS INTEGER) + CAST(new_trades_cfd_crypto IS DISTINCT FROM old_new_trades_cfd_crypto AS INTEGER) + CAST(new_trades_fx_comm_ind IS DISTINCT FROM old_new_trades_fx_comm_ind AS INTEGER) + CAST(new_trades_total IS DISTINCT FROM old_new_trades_total AS INTEGER) + CAST(revenue_copy IS DISTINCT FROM old_revenue_copy AS INTEGER) + CAST(revenue_real_stocks IS DISTINCT FROM old_revenue_real_stocks AS INTEGER) + CAST(revenue_cfd_stocks IS DISTINCT FROM old_revenue_cfd_stocks AS INTEGER) + CAST(revenue_real_crypto IS DISTINCT FROM old_revenue_real_crypto AS INTEGER) + CAST(revenue_cfd_crypto IS DISTINCT FROM old_revenue_cfd_crypto AS INTEGER) + CAST(revenue_fx_comm_ind IS DISTINCT FROM old_revenue_fx_comm_ind AS INTEGER) + CAST(revenue_total IS DISTINCT FROM old_revenue_total AS INTEGER) + CAST(eom_equity_copy IS DISTINCT FROM old_eom_equity_copy AS INTEGER) + CAST(eom_equity_real_stocks IS DISTINCT FROM old_eom_equity_real_stocks AS INTEGER) + CAST(eom_equity_cfd_stocks IS DISTINCT FROM old_eom_equity_cfd_stocks AS INTEGER) + CAST(eom_equity_real_crypto IS DISTINCT FROM old_eom_equity_real_crypto AS INTEGER) + CAST(eom_equity_cfd_crypto IS DISTINCT FROM old_eom_equity_cfd_crypto AS INTEGER) + CAST(eom_equity_fx_comm_ind IS DISTINCT FROM old_eom_equity_fx_comm_ind AS INTEGER) + CAST(eom_equity IS DISTINCT FROM old_eom_equity AS INTEGER) AS repairs FROM repaired
