-- symbol_peers: reference statement of the query for DuckDB over the landed tables.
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
priced AS (
    SELECT symbol, date, CASE WHEN close > 0 AND isfinite(close) THEN close END AS price FROM bars
),
moves AS (
    SELECT symbol, date, lag(date) OVER w AS since, price / lag(price) OVER w - 1 AS move
    FROM priced WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
pairs AS (
    SELECT a.symbol, b.symbol AS peer, corr(a.move, b.move) AS correlation, count(*) AS shared
    FROM moves a JOIN moves b ON a.date = b.date AND a.since = b.since AND a.symbol <> b.symbol
    WHERE a.move IS NOT NULL AND b.move IS NOT NULL
    GROUP BY a.symbol, b.symbol
    HAVING count(*) >= 30 AND min(a.move) < max(a.move) AND min(b.move) < max(b.move)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 6) DESC, peer) AS rank FROM pairs
)
SELECT symbol, peer, rank, correlation, shared FROM ranked WHERE rank <= 5
