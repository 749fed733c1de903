-- Per trading date: last Thursdays of this and the next two months that fall strictly after it.
WITH dates AS (SELECT DISTINCT trading_date AS d FROM equity_bars),
m AS (
  SELECT d, last_day(CAST(date_trunc('month', d) + k * INTERVAL 1 MONTH AS DATE)) AS month_end FROM dates, range(0, 3) AS t(k)
), e AS (
  SELECT d, CAST(month_end - ((isodow(month_end) - 4 + 7) % 7) * INTERVAL 1 DAY AS DATE) AS expiry FROM m
)
SELECT d AS as_of_date, CAST(row_number() OVER (PARTITION BY d ORDER BY expiry) AS INTEGER) AS n, expiry
FROM e WHERE expiry > d
