-- forecast_backtest: reference statement of the query for DuckDB over the landed tables.
WITH price_bar_rows AS (
    SELECT symbol,
           CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$')
                THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS d,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
           volume
    FROM price_rows
    WHERE symbol IS NOT NULL
),
ranked_copies AS (
    SELECT *,
           count(*) OVER (PARTITION BY symbol, d) AS copies,
           row_number() OVER (
               PARTITION BY symbol, d
               ORDER BY (open IS NULL)::INT + (high IS NULL)::INT + (low IS NULL)::INT + (close IS NULL)::INT
                        + (adj_close IS NULL)::INT + (volume IS NULL)::INT,
                        adj_close ASC NULLS LAST, close ASC NULLS LAST, open ASC NULLS LAST,
                        high ASC NULLS LAST, low ASC NULLS LAST, volume ASC NULLS LAST) AS copy_rank
    FROM price_bar_rows
    WHERE d IS NOT NULL
),
bars AS (
    SELECT symbol, d AS date, open, high, low, close, adj_close, volume, copies
    FROM ranked_copies WHERE copy_rank = 1
),
pair_rows AS (
    SELECT symbol, date, close, open, high, low, adj_close, volume,
           lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close,
           lead(close) OVER (PARTITION BY symbol ORDER BY date) AS target,
           lead(date) OVER (PARTITION BY symbol ORDER BY date) AS next_date
    FROM bars
),
pairs AS (
    SELECT symbol, date, close, prev_close, target, next_date
    FROM pair_rows
    WHERE prev_close IS NOT NULL AND target IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL
      AND low IS NOT NULL AND close IS NOT NULL AND adj_close IS NOT NULL AND volume IS NOT NULL
),
days AS (
    SELECT symbol, date, close AS last_close, lead(close) OVER (PARTITION BY symbol ORDER BY date) AS actual,
           lead(date) OVER (PARTITION BY symbol ORDER BY date) AS next_date
    FROM bars
),
known AS (  -- every pair that was complete on each day
    SELECT symbol, days.date, pairs.date AS pair_date, close, prev_close, target,
           row_number() OVER (PARTITION BY symbol, days.date ORDER BY pairs.date) AS place,
           count(*) OVER (PARTITION BY symbol, days.date) AS n
    FROM days JOIN pairs USING (symbol)
    WHERE pairs.next_date <= days.date AND days.next_date IS NOT NULL
),
fits AS (
    SELECT symbol, date, max_by(close, pair_date) AS x,
           min(prev_close) FILTER (place <= n - ceil(0.2 * n)) = max(prev_close) FILTER (place <= n - ceil(0.2 * n)) AS flat,
           avg(target) FILTER (place <= n - ceil(0.2 * n)) AS mean_target,
           regr_slope(target, prev_close) FILTER (place <= n - ceil(0.2 * n)) AS slope,
           regr_intercept(target, prev_close) FILTER (place <= n - ceil(0.2 * n)) AS intercept
    FROM known WHERE n >= 10 GROUP BY symbol, date
)
SELECT symbol, date, CASE WHEN flat THEN mean_target ELSE intercept + slope * x END AS prediction, last_close, actual
FROM fits JOIN days USING (symbol, date)
