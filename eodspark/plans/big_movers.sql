-- Per trading date: codes above 100 on more than 100,000 shares that moved more than 3%, with volume surge, category and miss reason.
WITH m AS (
  SELECT b.trading_date, b.sc_code, b.sc_name,
         (CAST(b.close_price AS DOUBLE) - CAST(b.prev_close AS DOUBLE)) / CAST(b.prev_close AS DOUBLE) * 100 AS day_return_pct,
         CASE WHEN coalesce(p.no_of_shrs, 0) = 0 THEN 1.0
              ELSE CAST(b.no_of_shrs AS DOUBLE) / CAST(p.no_of_shrs AS DOUBLE) END AS volume_surge
  FROM equity_bars b
  LEFT JOIN equity_bars p ON p.sc_code = b.sc_code AND p.trading_date = b.trading_date - INTERVAL 1 DAY
  WHERE b.close_price > 100 AND b.no_of_shrs > 100000 AND b.prev_close > 0
    AND abs(b.close_price - b.prev_close) * 100 > 3 * b.prev_close
)
SELECT trading_date, sc_code, sc_name, day_return_pct, volume_surge,
       CASE WHEN day_return_pct > 5 THEN 'GAINER_5PCT+' WHEN day_return_pct > 3 THEN 'GAINER_3-5PCT'
            WHEN day_return_pct < -5 THEN 'LOSER_5PCT+' ELSE 'LOSER_3-5PCT' END AS mover_category,
       CASE WHEN volume_surge < 1.5 THEN 'LOW_VOLUME_HISTORY' WHEN volume_surge > 5 THEN 'SUDDEN_SPIKE_NO_BUILDUP'
            ELSE 'BELOW_SCORE_THRESHOLD' END AS miss_reason
FROM m
