-- Per trading date: watchlist size, counts by direction, mean score, low-quality count and codes with listed options.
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
),
metrics AS (
SELECT as_of_date, sc_code, latest_date, c AS close_price, volume_ratio, turnover_ratio, trades_ratio,
       price_change_pct, intraday_volatility_pct, price_strength,
       CASE WHEN h < 3 THEN intraday_volatility_pct ELSE atr_raw / c * 100 END AS atr_pct,
       CASE WHEN h < 3 THEN price_change_pct ELSE (c - c3) / c3 * 100 END AS momentum_3d,
       CASE WHEN h < 3 THEN volume_ratio WHEN h = 3 THEN 1 ELSE v_recent / v_before END AS volume_trend,
       turn / 1e7 AS turnover_cr,
       CAST(h + 1 AS INTEGER) AS days_analyzed
FROM m
),
score AS (
  SELECT m.*,
    (CASE WHEN volume_ratio >= 3 AND volume_trend >= 1.2 THEN 25 WHEN volume_ratio >= 2.5 THEN 20
          WHEN volume_ratio >= 2 THEN 15 WHEN volume_ratio >= 1.5 THEN 10 ELSE 0 END)
    + (CASE WHEN abs(momentum_3d) > 5 AND volume_ratio > 1.5 THEN 20 WHEN abs(momentum_3d) > 3 THEN 15
            WHEN abs(momentum_3d) > 2 THEN 10 ELSE 0 END)
    + (CASE WHEN atr_pct >= 3 THEN 15 WHEN atr_pct >= 2 THEN 12 WHEN atr_pct >= 1.5 THEN 8
            WHEN atr_pct >= 1 THEN 5 ELSE 0 END)
    + (CASE WHEN turnover_cr >= 100 THEN 20 WHEN turnover_cr >= 50 THEN 15 WHEN turnover_cr >= 25 THEN 10
            WHEN turnover_cr >= 10 THEN 5 ELSE 0 END)
    + (CASE WHEN trades_ratio >= 2 THEN 10 WHEN trades_ratio >= 1.5 THEN 7 WHEN trades_ratio >= 1.2 THEN 4
            ELSE 0 END)
    + (CASE WHEN price_strength >= 80 THEN 10 WHEN price_strength >= 70 THEN 7
            WHEN price_strength <= 20 THEN 8 WHEN price_strength <= 30 THEN 5 ELSE 0 END)
    + (CASE WHEN sc_code IN (SELECT sc_code FROM liquid_codes) THEN 10 ELSE 0 END) AS options_score,
    CASE WHEN days_analyzed >= 10 THEN 'HIGH' WHEN days_analyzed >= 5 THEN 'MEDIUM' ELSE 'LOW' END AS data_quality,
    (CASE WHEN momentum_3d > 2 THEN 1 ELSE 0 END) + (CASE WHEN price_strength >= 70 THEN 1 ELSE 0 END)
      + (CASE WHEN price_change_pct > 1 THEN 1 ELSE 0 END) AS bull_votes,
    (CASE WHEN momentum_3d < -2 THEN 1 ELSE 0 END) + (CASE WHEN price_strength <= 30 THEN 1 ELSE 0 END)
      + (CASE WHEN price_change_pct < -1 THEN 1 ELSE 0 END) AS bear_votes
  FROM metrics m
), voted AS (
  SELECT *, CASE WHEN bull_votes >= 2 THEN 'BULLISH' WHEN bear_votes >= 2 THEN 'BEARISH' ELSE 'NEUTRAL/WAIT' END AS direction
  FROM score
), scored AS (
  SELECT *,
    CASE WHEN direction = 'BULLISH' THEN CASE WHEN atr_pct >= 2 THEN 'BUY CALL (ATM/Slightly OTM)' ELSE 'BUY CALL (ATM)' END
         WHEN direction = 'BEARISH' THEN CASE WHEN atr_pct >= 2 THEN 'BUY PUT (ATM/Slightly OTM)' ELSE 'BUY PUT (ATM)' END
         ELSE 'STRADDLE/STRANGLE or WAIT' END AS strategy_type,
    CASE WHEN direction = 'NEUTRAL/WAIT' THEN 'HIGH' WHEN atr_pct >= 2 THEN 'MEDIUM-HIGH' ELSE 'MEDIUM' END AS risk_level,
    round_even(close_price / 50, 0) * 50 AS atm_strike
  FROM voted
)
, breadth AS (
  SELECT trading_date, count(*) FILTER (WHERE close_price > prev_close) / count(*) AS advance_ratio,
         count(*) FILTER (WHERE close_price < prev_close) / count(*) AS decline_ratio,
         CASE WHEN coalesce(sum(no_of_shrs) FILTER (WHERE close_price > prev_close), 0)
                   + coalesce(sum(no_of_shrs) FILTER (WHERE close_price < prev_close), 0) = 0 THEN 0.5
              ELSE coalesce(sum(no_of_shrs) FILTER (WHERE close_price > prev_close), 0)
                   / (coalesce(sum(no_of_shrs) FILTER (WHERE close_price > prev_close), 0)
                      + coalesce(sum(no_of_shrs) FILTER (WHERE close_price < prev_close), 0)) END AS up_volume_ratio
  FROM equity_bars WHERE prev_close > 0 AND no_of_shrs > 0 AND close_price > 0 GROUP BY trading_date
), daily AS (
  SELECT trading_date, count(*) FILTER (WHERE close_price > prev_close) / count(*) AS adv_ratio,
         avg((CAST(close_price AS DOUBLE) - CAST(prev_close AS DOUBLE)) / CAST(prev_close AS DOUBLE) * 100) AS avg_chg
  FROM equity_bars WHERE prev_close > 0 AND no_of_shrs > 0 GROUP BY trading_date
), regime AS (
  SELECT d.trading_date,
         CASE WHEN count(v.trading_date) = 0 THEN 'UNKNOWN'
              WHEN avg(v.adv_ratio) >= 0.60 AND avg(v.avg_chg) > 0.5 THEN 'STRONG_BULLISH'
              WHEN avg(v.adv_ratio) >= 0.55 THEN 'BULLISH' WHEN avg(v.adv_ratio) >= 0.45 THEN 'NEUTRAL'
              WHEN avg(v.adv_ratio) >= 0.40 THEN 'BEARISH' ELSE 'STRONG_BEARISH' END AS regime
  FROM (SELECT DISTINCT trading_date FROM equity_bars) d
  LEFT JOIN daily v ON v.trading_date BETWEEN d.trading_date - INTERVAL 10 DAY AND d.trading_date
  GROUP BY d.trading_date
), gated AS (
  SELECT s.*,
    coalesce(r.regime, 'UNKNOWN') AS regime,
    CASE WHEN s.direction = 'BULLISH' THEN 5
           + CASE WHEN coalesce(r.regime, 'UNKNOWN') IN ('BULLISH', 'STRONG_BULLISH') THEN 3
                  WHEN r.regime = 'NEUTRAL' THEN 1 ELSE -3 END
           + CASE WHEN coalesce(b.advance_ratio, 0.5) > 0.60 THEN 2 WHEN coalesce(b.advance_ratio, 0.5) < 0.45 THEN -2 ELSE 0 END
           + CASE WHEN coalesce(b.up_volume_ratio, 0.5) > 0.60 THEN 1 ELSE 0 END
         WHEN s.direction = 'BEARISH' THEN 5
           + CASE WHEN coalesce(r.regime, 'UNKNOWN') IN ('BEARISH', 'STRONG_BEARISH') THEN 3
                  WHEN r.regime = 'NEUTRAL' THEN 2 WHEN r.regime = 'BULLISH' THEN 0 ELSE -2 END
           + CASE WHEN coalesce(b.decline_ratio, 0.5) > 0.55 THEN 2 ELSE 0 END
           + CASE WHEN coalesce(b.up_volume_ratio, 0.5) < 0.40 THEN 1 ELSE 0 END
         ELSE 5 END AS conf10
  FROM scored s
  LEFT JOIN breadth b ON b.trading_date = s.as_of_date
  LEFT JOIN regime r ON r.trading_date = s.as_of_date
), screened AS (
  SELECT *, conf10 / 10.0 AS market_confidence,
         row_number() OVER (PARTITION BY as_of_date ORDER BY options_score DESC, sc_code ASC) AS rnk
  FROM gated
  WHERE close_price BETWEEN 100 AND 10000 AND volume_ratio BETWEEN 1.3 AND 50 AND turnover_cr >= 5
    AND options_score >= 40 AND days_analyzed >= 2
    AND (direction = 'NEUTRAL/WAIT' OR (direction = 'BULLISH' AND conf10 >= 6) OR (direction = 'BEARISH' AND conf10 >= 5))
), names AS (
  SELECT sc_code, trading_date, sc_name FROM equity_bars
),
wl AS (SELECT * FROM screened WHERE rnk <= 30),
fno AS (
  SELECT m.sc_code FROM (SELECT sc_code, min(nse_symbol) AS nse_symbol FROM symbol_map WHERE variant = 'chain' GROUP BY sc_code) m
  JOIN contract_specs s ON s.nse_symbol = m.nse_symbol
)
SELECT as_of_date, count(*) AS total,
       count(*) FILTER (WHERE direction = 'BULLISH') AS bullish,
       count(*) FILTER (WHERE direction = 'BEARISH') AS bearish,
       count(*) FILTER (WHERE direction = 'NEUTRAL/WAIT') AS neutral,
       avg(options_score) AS avg_score,
       count(*) FILTER (WHERE data_quality = 'LOW') AS low_quality,
       count(*) FILTER (WHERE sc_code IN (SELECT sc_code FROM fno)) AS with_options,
       count(*) FILTER (WHERE sc_code NOT IN (SELECT sc_code FROM fno)) AS without_options
FROM wl GROUP BY as_of_date
