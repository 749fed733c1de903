-- Per equity code: derivatives symbol (map entry, else a listed symbol named as a whole word), eligibility and contract specs.
WITH codes AS (
  SELECT sc_code, arg_max(sc_name, trading_date) AS sc_name FROM equity_bars GROUP BY sc_code
), mapped AS (
  SELECT sc_code, min(nse_symbol) AS map_symbol FROM symbol_map WHERE variant = 'setup' GROUP BY sc_code
), words AS (
  SELECT DISTINCT sc_code, unnest(regexp_split_to_array(upper(trim(sc_name)), '[^\p{L}\p{N}]+')) AS word FROM codes
), by_name AS (
  SELECT w.sc_code, arg_min(s.nse_symbol, (s.priority, s.nse_symbol)) AS name_symbol
  FROM words w JOIN contract_specs s ON s.nse_symbol = w.word GROUP BY w.sc_code
), j AS (
  SELECT c.sc_code, c.sc_name, coalesce(m.map_symbol, n.name_symbol) AS symbol,
         CASE WHEN m.map_symbol IS NOT NULL THEN 'MAP' WHEN n.name_symbol IS NOT NULL THEN 'NAME' ELSE 'NONE' END AS match
  FROM codes c LEFT JOIN mapped m ON m.sc_code = c.sc_code LEFT JOIN by_name n ON n.sc_code = c.sc_code
)
SELECT j.sc_code, j.sc_name, j.symbol, j.match, s.nse_symbol IS NOT NULL AS is_fno,
       CAST(coalesce(s.lot_size, 100) AS INTEGER) AS lot_size,
       CASE WHEN s.nse_symbol IS NULL THEN 0.05 ELSE s.tick_size END AS tick_size,
       CASE WHEN s.nse_symbol IS NULL THEN 50.0 ELSE s.strike_interval END AS strike_interval
FROM j LEFT JOIN contract_specs s ON s.nse_symbol = j.symbol
