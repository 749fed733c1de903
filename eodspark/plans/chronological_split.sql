-- Each training row labelled train or test: the first eighty percent by date, then code, are train.
WITH t AS (
WITH as_of AS (SELECT max(trading_date) AS d FROM equity_bars),
kept AS (
  SELECT b.* FROM equity_bars b, as_of
  WHERE b.trading_date BETWEEN as_of.d - INTERVAL 90 DAY AND as_of.d AND b.close_price > 100 AND b.no_of_shrs > 10000
), f AS (
  SELECT sc_code, trading_date, CAST(close_price AS DOUBLE) AS close_price,
         CASE WHEN prev_close > 0 THEN CAST(close_price - prev_close AS DOUBLE) / CAST(prev_close AS DOUBLE) * 100 ELSE 0 END AS price_change_pct,
         CASE WHEN open_price > 0 THEN CAST(high_price - low_price AS DOUBLE) / CAST(open_price AS DOUBLE) * 100 ELSE 0 END AS daily_range_pct,
         CASE WHEN high_price - low_price > 0 THEN CAST(close_price - low_price AS DOUBLE) / CAST(high_price - low_price AS DOUBLE) * 100 ELSE 50 END AS price_strength,
         CAST(no_of_shrs AS DOUBLE) / CAST(lag(no_of_shrs) OVER w AS DOUBLE) AS volume_ratio,
         CASE WHEN lag(close_price, 3) OVER w IS NULL THEN 0
              ELSE CAST(close_price - lag(close_price, 3) OVER w AS DOUBLE) / CAST(lag(close_price, 3) OVER w AS DOUBLE) * 100 END AS momentum_3d,
         CAST(net_turnover AS DOUBLE) / 1e7 AS turnover_cr,
         ln(1 + CAST(no_of_shrs AS DOUBLE)) AS log_volume,
         ln(1 + CAST(net_turnover AS DOUBLE)) AS log_turnover,
         lag(trading_date) OVER w IS NULL AS is_first,
         lead(trading_date) OVER w IS NULL AS is_last
  FROM kept WINDOW w AS (PARTITION BY sc_code ORDER BY trading_date)
), l AS (
  SELECT *, lead(price_change_pct) OVER (PARTITION BY sc_code ORDER BY trading_date) AS next_day_return FROM f
)
SELECT sc_code, trading_date, close_price, price_change_pct, daily_range_pct, price_strength, volume_ratio,
       momentum_3d, turnover_cr,
       CAST(coalesce(volume_ratio > 2, false) AS INTEGER) AS volume_spike,
       CAST(coalesce(abs(momentum_3d) > 3, false) AS INTEGER) AS strong_momentum,
       CAST(coalesce(price_strength > 70, false) AS INTEGER) AS bullish_close,
       CAST(coalesce(price_strength < 30, false) AS INTEGER) AS bearish_close,
       log_volume, log_turnover, next_day_return,
       CAST(coalesce(next_day_return > 0, false) AS INTEGER) AS next_day_up
FROM l WHERE NOT is_first AND NOT is_last
), n AS (SELECT floor(0.8 * count(*)) AS n_train FROM t)
SELECT sc_code, trading_date,
       CASE WHEN row_number() OVER (ORDER BY trading_date, sc_code) <= (SELECT n_train FROM n) THEN 'train' ELSE 'test' END AS split
FROM t
