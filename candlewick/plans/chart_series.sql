-- chart_series: reference statement of the query for DuckDB over the landed tables.
SELECT download_id, symbol, CAST(date AS DATE) AS date,
       CASE WHEN bool_or(adj_close IS NOT NULL) OVER (PARTITION BY download_id) THEN adj_close ELSE close END AS price,
       CASE WHEN bool_or(adj_close IS NOT NULL) OVER (PARTITION BY download_id) THEN 'adj_close' ELSE 'close' END
           AS price_source,
       close, volume
FROM history_files
