-- Per ledger position: the first later bar at which an exit rule holds, by judging every later bar, against the exit recorded.
WITH bars AS (
  SELECT DISTINCT sc_code, trading_date, close_price, high_price FROM equity_bars WHERE close_price IS NOT NULL
), judged AS (
  SELECT p.trade_id, b.trading_date, b.close_price, date_diff('day', p.entry_date, b.trading_date) AS held,
         CASE WHEN p.direction = 'BUY' THEN 1 ELSE -1 END * (b.close_price - p.entry_price) AS gain,
         p.direction, p.entry_price, b.high_price
  FROM paper_positions p JOIN bars b ON b.sc_code = p.sc_code AND b.trading_date > p.entry_date
  WHERE p.entry_price > 0
), reasons AS (
  SELECT *, CASE WHEN gain * 100 <= -2 * entry_price THEN 'STOP_LOSS' WHEN gain * 100 >= 3 * entry_price THEN 'TARGET'
                 WHEN held >= 5 THEN 'TIME_EXIT'
                 WHEN direction = 'BUY' AND gain * 100 > entry_price AND gain * 1000 < 15 * entry_price AND held >= 2
                      AND high_price * 1000 > close_price * 1015 THEN 'TRAILING_STOP' END AS reason
  FROM judged
), due AS (
  SELECT trade_id, min(trading_date) AS due_date, arg_min(reason, trading_date) AS due_reason,
         arg_min(close_price, trading_date) AS due_price,
         arg_min(CAST(gain AS DOUBLE) / CAST(entry_price AS DOUBLE) * 100, trading_date) AS due_pnl_percent
  FROM reasons WHERE reason IS NOT NULL GROUP BY trade_id
), v AS (
  SELECT p.trade_id, p.sc_code, d.due_date, d.due_reason, d.due_price, d.due_pnl_percent, p.exit_date,
         CASE WHEN p.exit_date IS NULL AND d.due_date IS NULL THEN 'OPEN' WHEN p.exit_date IS NULL THEN 'OVERDUE'
              WHEN d.due_date IS NULL OR d.due_date > p.exit_date THEN 'EARLY'
              WHEN d.due_date = p.exit_date THEN 'ON_TIME' ELSE 'LATE' END AS verdict
  FROM paper_positions p LEFT JOIN due d ON d.trade_id = p.trade_id
)
SELECT *, CAST(CASE verdict WHEN 'LATE' THEN date_diff('day', due_date, exit_date)
                            WHEN 'OVERDUE' THEN date_diff('day', due_date, (SELECT max(trading_date) FROM equity_bars))
                            ELSE 0 END AS INTEGER) AS days_late
FROM v
