-- chrono_split: reference statement of the query for DuckDB over the landed tables.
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
           last_value(close) OVER (PARTITION BY symbol ORDER BY date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_close,
           max(date) OVER (PARTITION BY symbol) AS last_date
    FROM bars
),
pairs AS (
    SELECT symbol, date, close, prev_close, target, last_close, last_date
    FROM pair_rows
    WHERE prev_close IS NOT NULL AND target IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL
      AND low IS NOT NULL AND close IS NOT NULL AND adj_close IS NOT NULL AND volume IS NOT NULL
),
split AS (
    SELECT *,
           CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY date) > n - ceil(0.2 * n)
                THEN 'test' ELSE 'train' END AS part
    FROM (SELECT *, count(*) OVER (PARTITION BY symbol) AS n FROM pairs) counted
    WHERE n >= 10
),
fit AS (
    SELECT symbol,
           CASE WHEN min(prev_close) = max(prev_close) THEN 0.0 ELSE regr_slope(target, prev_close) END AS slope,
           CASE WHEN min(prev_close) = max(prev_close) THEN avg(target)
                ELSE regr_intercept(target, prev_close) END AS intercept,
           CAST(count(*) AS INTEGER) AS n_train
    FROM split WHERE part = 'train' GROUP BY symbol
)
SELECT symbol, date, prev_close, target, part FROM split
