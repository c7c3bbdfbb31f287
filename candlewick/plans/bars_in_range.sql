-- bars_in_range: reference statement of the query for DuckDB over the landed tables.
WITH rows AS (
    SELECT symbol, CAST(date AS DATE) AS date,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           volume,
           row_number() OVER (PARTITION BY symbol, CAST(date AS DATE)
                              ORDER BY downloaded_at DESC, download_id DESC) AS rn
    FROM history_files
)
SELECT symbol, date, open, high, low, close, volume FROM rows
WHERE rn = 1 AND symbol IN ('VELQ', 'KORV', 'TAMZ') AND date >= DATE '2024-01-01' AND date < DATE '2024-07-01'
