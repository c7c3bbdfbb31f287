-- symbol_coverage: reference statement of the query for DuckDB over the landed tables.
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
newest AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn,
           count(*) OVER (PARTITION BY symbol) AS total
    FROM bars
),
cut AS (SELECT * FROM newest WHERE rn <= 30 AND total >= 10),
with_mean AS (
    SELECT *,
           CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS ma_5,
           lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev
    FROM cut
    WINDOW w5 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
),
features AS (
    SELECT symbol, date, open, high, low, volume, ma_5, close FROM with_mean
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
      AND volume IS NOT NULL AND ma_5 IS NOT NULL AND NOT (close = 0 AND coalesce(prev = 0, false))
),
pair_counts AS (
    SELECT symbol, count(*) AS pairs FROM (
        SELECT symbol, open, high, low, close, adj_close, volume,
               lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close,
               lead(close) OVER (PARTITION BY symbol ORDER BY date) AS target
        FROM bars) p
    WHERE prev_close IS NOT NULL AND target IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL
      AND low IS NOT NULL AND close IS NOT NULL AND adj_close IS NOT NULL AND volume IS NOT NULL
    GROUP BY symbol
),
feature_counts AS (SELECT symbol, count(*) AS forest_rows FROM features GROUP BY symbol),
spans AS (
    SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS bars,
           count(*) FILTER (WHERE close IS NULL) AS null_close_bars,
           CAST(coalesce(max(gap), 0) AS INTEGER) AS max_gap_days
    FROM (SELECT *, date - lag(date) OVER (PARTITION BY symbol ORDER BY date) AS gap FROM bars) g
    GROUP BY symbol
)
SELECT s.symbol, s.first_date, s.last_date, s.bars, s.null_close_bars, s.max_gap_days,
       coalesce(p.pairs, 0) AS pairs, coalesce(p.pairs, 0) >= 10 AS eligible_linear,
       CAST(coalesce(f.forest_rows, 0) AS INTEGER) AS forest_rows, coalesce(f.forest_rows, 0) >= 1 AS eligible_forest
FROM spans s LEFT JOIN pair_counts p USING (symbol) LEFT JOIN feature_counts f USING (symbol)
