-- Per unmapped code: every listed symbol of which the name has at least three fifths of the letter pieces, by comparing all pairs.
WITH names AS (
  SELECT sc_code, arg_max(sc_name, trading_date) AS sc_name FROM equity_bars
  WHERE sc_code NOT IN (SELECT sc_code FROM symbol_map) GROUP BY sc_code
), n AS (
  SELECT *, regexp_replace(upper(sc_name), '[^\p{L}]', '', 'g') AS l FROM names
), s AS (
  SELECT nse_symbol, priority, regexp_replace(upper(nse_symbol), '[^\p{L}]', '', 'g') AS l FROM contract_specs
), np AS (
  SELECT sc_code, sc_name, list_distinct([substring(l, i, 3) FOR i IN range(1, length(l) - 1)]) AS pieces FROM n
), sp AS (
  SELECT nse_symbol, priority, list_distinct([substring(l, i, 3) FOR i IN range(1, length(l) - 1)]) AS own FROM s WHERE length(l) >= 3
), pairs AS (
  SELECT *, len(list_intersect(pieces, own)) AS shared, len(own) AS size FROM np, sp
)
SELECT sc_code, sc_name, nse_symbol, shared / size AS similarity,
       CAST(row_number() OVER (PARTITION BY sc_code ORDER BY shared / size DESC, size DESC, priority, nse_symbol) AS INTEGER) AS rank
FROM pairs WHERE 5 * shared >= 3 * size
