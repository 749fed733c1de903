-- Statistics of positions entered in the thirty days up to the newest trading date.
WITH as_of AS (SELECT max(trading_date) AS d FROM equity_bars),
r AS (SELECT p.*, CAST(p.pnl_percent AS DOUBLE) AS pct FROM paper_positions p, as_of WHERE p.entry_date >= as_of.d - INTERVAL 30 DAY)
SELECT (SELECT d FROM as_of) AS as_of_date, count(*) AS total,
       count(*) FILTER (WHERE status = 'OPEN') AS open,
       count(*) FILTER (WHERE status = 'CLOSED') AS closed,
       coalesce(sum(CAST(pnl_amount AS DOUBLE)) FILTER (WHERE status = 'CLOSED'), 0.0) AS total_pnl,
       avg(pct) FILTER (WHERE status = 'CLOSED') AS avg_pnl_pct,
       max(pct) FILTER (WHERE status = 'CLOSED') AS best_pct,
       min(pct) FILTER (WHERE status = 'CLOSED') AS worst_pct,
       avg(pct) FILTER (WHERE status = 'CLOSED' AND pct > 0) AS avg_win_pct,
       avg(pct) FILTER (WHERE status = 'CLOSED' AND pct <= 0) AS avg_loss_pct,
       avg(CAST(holding_days AS DOUBLE)) FILTER (WHERE status = 'CLOSED') AS avg_holding_days
FROM r
