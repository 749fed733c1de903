-- Per derivatives underlying and date: strike interval by price band, ATM strike and strikes within five steps with moneyness.
WITH codes AS (
  SELECT m.sc_code FROM (SELECT sc_code, min(nse_symbol) AS nse_symbol FROM symbol_map WHERE variant = 'chain' GROUP BY sc_code) m
  JOIN contract_specs s ON s.nse_symbol = m.nse_symbol
), spots AS (
  SELECT DISTINCT b.trading_date, b.sc_code, CAST(b.close_price AS DOUBLE) AS spot
  FROM equity_bars b JOIN codes c ON c.sc_code = b.sc_code WHERE b.close_price > 0
), iv AS (
  SELECT *, CASE WHEN spot < 100 THEN 2.5 WHEN spot < 250 THEN 5 WHEN spot < 500 THEN 10 WHEN spot < 1000 THEN 20
                 WHEN spot < 2500 THEN 50 ELSE 100 END AS strike_interval FROM spots
), atm AS (SELECT *, round_even(spot / strike_interval, 0) * strike_interval AS atm_strike FROM iv)
SELECT trading_date, sc_code, spot, CAST(strike_interval AS DOUBLE) AS strike_interval, atm_strike,
       atm_strike + k * strike_interval AS strike,
       atm_strike + k * strike_interval = atm_strike AS is_atm,
       CASE WHEN atm_strike + k * strike_interval < spot THEN 'ITM' ELSE 'OTM' END AS call_moneyness,
       CASE WHEN atm_strike + k * strike_interval > spot THEN 'ITM' ELSE 'OTM' END AS put_moneyness
FROM atm, range(-5, 6) AS t(k)
WHERE atm_strike + k * strike_interval > 0
