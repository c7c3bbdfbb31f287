-- adjusted_history: reference statement of the query for DuckDB over the landed tables.
WITH rows AS (
    SELECT symbol, CAST(date AS DATE) AS date, download_id, downloaded_at,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN close > 0 AND isfinite(close) AND adj_close > 0 AND isfinite(adj_close) THEN adj_close / close END AS factor
    FROM history_files
),
bars AS (
    SELECT symbol, date, arg_max(struct_pack(c := close), (downloaded_at, download_id)).c AS close FROM rows GROUP BY symbol, date
),
neighbours AS (
    SELECT symbol, date, close, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS before FROM bars
),
steps AS (
    SELECT n.symbol, n.date, arg_max(a.factor / b.factor, (b.downloaded_at, b.download_id)) AS step
    FROM neighbours n
    JOIN rows b ON b.symbol = n.symbol AND b.date = n.date AND b.factor IS NOT NULL
    JOIN rows a ON a.symbol = n.symbol AND a.date = n.before AND a.factor IS NOT NULL AND a.download_id = b.download_id
    GROUP BY n.symbol, n.date
)
SELECT symbol, date, close,
       close * coalesce(product(coalesce(step, 1)) OVER (PARTITION BY symbol ORDER BY date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS adj_close,
       step IS NOT NULL AS linked
FROM neighbours LEFT JOIN steps USING (symbol, date)
