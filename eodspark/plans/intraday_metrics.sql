-- Per as-of date and code: the latest bar in the fifteen-day window against the code's earlier window bars.
WITH dates AS (SELECT DISTINCT trading_date AS d FROM equity_bars),
f AS (
  SELECT sc_code, trading_date, CAST(open_price AS DOUBLE) AS o, CAST(high_price AS DOUBLE) AS hi,
         CAST(low_price AS DOUBLE) AS lo, CAST(close_price AS DOUBLE) AS c, CAST(prev_close AS DOUBLE) AS pc,
         CAST(no_of_shrs AS DOUBLE) AS vol, CAST(no_of_trades AS DOUBLE) AS trades, CAST(net_turnover AS DOUBLE) AS turn
  FROM equity_bars WHERE no_of_shrs > 0 AND close_price >= 100
), w AS (
  SELECT dates.d AS as_of_date, f.*,
         row_number() OVER (PARTITION BY dates.d, f.sc_code ORDER BY f.trading_date DESC) AS rn
  FROM dates JOIN f ON f.trading_date BETWEEN dates.d - INTERVAL 15 DAY AND dates.d
), a AS (
  SELECT as_of_date, sc_code, count(*) - 1 AS h,
         avg(vol) FILTER (WHERE rn > 1) AS mv, avg(turn) FILTER (WHERE rn > 1) AS mt,
         avg(trades) FILTER (WHERE rn > 1) AS mtr,
         avg(hi - lo) FILTER (WHERE rn BETWEEN 2 AND 6) AS atr_raw,
         max(c) FILTER (WHERE rn = 4) AS c3,
         avg(vol) FILTER (WHERE rn BETWEEN 2 AND 4) AS v_recent,
         avg(vol) FILTER (WHERE rn >= 5) AS v_before
  FROM w GROUP BY as_of_date, sc_code
), m AS (
  SELECT a.*, l.trading_date AS latest_date, l.c, l.o, l.hi, l.lo, l.pc, l.vol, l.turn, l.trades,
         CASE WHEN a.mv > 0 THEN l.vol / a.mv ELSE 0 END AS volume_ratio,
         CASE WHEN a.mt > 0 THEN l.turn / a.mt ELSE 0 END AS turnover_ratio,
         CASE WHEN a.mtr > 0 THEN l.trades / a.mtr ELSE 0 END AS trades_ratio,
         CASE WHEN l.pc > 0 THEN (l.c - l.pc) / l.pc * 100 ELSE 0 END AS price_change_pct,
         CASE WHEN l.o > 0 THEN (l.hi - l.lo) / l.o * 100 ELSE 0 END AS intraday_volatility_pct,
         CASE WHEN l.hi - l.lo > 0 THEN (l.c - l.lo) / (l.hi - l.lo) * 100 ELSE 50 END AS price_strength
  FROM a JOIN w l ON l.as_of_date = a.as_of_date AND l.sc_code = a.sc_code AND l.rn = 1
  WHERE a.h >= 1
)
SELECT as_of_date, sc_code, latest_date, c AS close_price, volume_ratio, turnover_ratio, trades_ratio,
       price_change_pct, intraday_volatility_pct, price_strength,
       CASE WHEN h < 3 THEN intraday_volatility_pct ELSE atr_raw / c * 100 END AS atr_pct,
       CASE WHEN h < 3 THEN price_change_pct ELSE (c - c3) / c3 * 100 END AS momentum_3d,
       CASE WHEN h < 3 THEN volume_ratio WHEN h = 3 THEN 1 ELSE v_recent / v_before END AS volume_trend,
       turn / 1e7 AS turnover_cr,
       CAST(h + 1 AS INTEGER) AS days_analyzed
FROM m
