-- Per trading date and series group: distinct codes, mean return and advance share over five trailing calendar days.
WITH dates AS (SELECT DISTINCT trading_date FROM equity_bars),
r AS (
  SELECT sc_code, sc_group, trading_date, close_price, prev_close,
         (CAST(close_price AS DOUBLE) - CAST(prev_close AS DOUBLE)) / CAST(prev_close AS DOUBLE) * 100 AS ret
  FROM equity_bars
  WHERE prev_close > 0 AND no_of_shrs > 0 AND sc_group IS NOT NULL AND sc_group <> ''
)
SELECT d.trading_date, r.sc_group,
       count(DISTINCT r.sc_code) AS stock_count,
       avg(r.ret) AS avg_return,
       count(*) FILTER (WHERE r.close_price > r.prev_close) / count(*) AS advance_pct
FROM dates d JOIN r ON r.trading_date BETWEEN d.trading_date - INTERVAL 5 DAY AND d.trading_date
GROUP BY d.trading_date, r.sc_group
HAVING count(DISTINCT r.sc_code) >= 5
