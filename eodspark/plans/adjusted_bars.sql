WITH bars AS (
    SELECT DISTINCT ON (sc_code, trading_date) * FROM equity_bars
), spaced AS (
    SELECT *, lag(close_price) OVER code AS last_close, lag(trading_date) OVER code AS last_date
    FROM bars WINDOW code AS (PARTITION BY sc_code ORDER BY trading_date)
), outages AS (
    SELECT CAST(day AS date) AS day
    FROM (SELECT unnest(generate_series(min(trading_date), max(trading_date), INTERVAL 1 DAY)) AS day FROM bars)
    WHERE isodow(day) <= 5
      AND CAST(day AS date) NOT IN (SELECT holiday FROM market_holidays)
      AND CAST(day AS date) NOT IN (SELECT trading_date FROM bars)
), factors AS (
    SELECT *, CASE WHEN prev_close > 0 AND last_close > 0
                    AND NOT EXISTS (SELECT 1 FROM outages WHERE day > last_date AND day < trading_date)
                   THEN CAST(prev_close AS double) / CAST(last_close AS double) ELSE 1 END AS factor
    FROM spaced
), adjusted AS (
    SELECT *, coalesce(product(factor) OVER (PARTITION BY sc_code ORDER BY trading_date
                                             ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS adjustment
    FROM factors
)
SELECT sc_code, trading_date, factor, adjustment,
       CAST(open_price AS double) * adjustment AS adjusted_open, CAST(high_price AS double) * adjustment AS adjusted_high,
       CAST(low_price AS double) * adjustment AS adjusted_low, CAST(close_price AS double) * adjustment AS adjusted_close,
       no_of_shrs / adjustment AS adjusted_volume
FROM adjusted
