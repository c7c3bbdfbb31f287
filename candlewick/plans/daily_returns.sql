-- daily_returns: reference statement of the query for DuckDB over the landed tables.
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
carried AS (
    SELECT symbol, date, close,
           last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
    FROM bars
)
SELECT symbol, date, close,
       CASE WHEN lag(f) OVER (PARTITION BY symbol ORDER BY date) = 0 THEN NULL
            ELSE f / lag(f) OVER (PARTITION BY symbol ORDER BY date) - 1 END AS ret
FROM carried
