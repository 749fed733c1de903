-- One performance row for the ledger as of the newest trading date.
WITH as_of AS (SELECT max(trading_date) AS d FROM equity_bars),
a AS (
  SELECT count(*) AS total_trades,
         count(*) FILTER (WHERE status = 'OPEN') AS open_positions,
         count(*) FILTER (WHERE status = 'CLOSED' AND exit_date = (SELECT d FROM as_of)) AS closed_today,
         count(*) FILTER (WHERE status = 'CLOSED') AS closed,
         coalesce(sum(CAST(pnl_amount AS DOUBLE)) FILTER (WHERE status = 'CLOSED'), 0) AS pnl,
         count(*) FILTER (WHERE status = 'CLOSED' AND pnl_percent > 0) AS total_winners,
         count(*) FILTER (WHERE status = 'CLOSED' AND pnl_percent <= 0) AS total_losers,
         avg(CAST(pnl_percent AS DOUBLE)) FILTER (WHERE status = 'CLOSED' AND pnl_percent > 0) AS avg_win,
         avg(CAST(pnl_percent AS DOUBLE)) FILTER (WHERE status = 'CLOSED' AND pnl_percent <= 0) AS avg_loss,
         coalesce(sum(CAST(pnl_amount AS DOUBLE)) FILTER (WHERE status = 'CLOSED' AND pnl_percent > 0), 0) AS gross_profit,
         sum(CAST(pnl_amount AS DOUBLE)) FILTER (WHERE status = 'CLOSED' AND pnl_percent <= 0) AS loss_sum
  FROM paper_positions
), g AS (SELECT *, CASE WHEN total_losers = 0 THEN 1.0 ELSE abs(loss_sum) END AS gross_loss FROM a)
SELECT (SELECT d FROM as_of) AS date, total_trades, open_positions, closed_today,
       CASE WHEN closed > 0 THEN pnl ELSE 0.0 END AS daily_pnl, total_winners, total_losers,
       CASE WHEN closed > 0 THEN total_winners / closed * 100.0 ELSE 0.0 END AS win_rate,
       CASE WHEN closed > 0 THEN coalesce(avg_win, 0.0) ELSE 0.0 END AS avg_win,
       CASE WHEN closed > 0 THEN coalesce(avg_loss, 0.0) ELSE 0.0 END AS avg_loss,
       CASE WHEN closed > 0 AND gross_loss <> 0 THEN gross_profit / gross_loss ELSE 0.0 END AS profit_factor,
       1000000.0 AS starting_capital,
       1000000.0 + CASE WHEN closed > 0 THEN pnl ELSE 0.0 END AS current_capital
FROM g
