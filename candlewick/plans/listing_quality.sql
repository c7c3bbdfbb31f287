-- listing_quality: reference statement of the query for DuckDB over the landed tables.
SELECT count(*) AS rows,
       count(*) FILTER (WHERE symbol IS NULL) AS null_symbols,
       count(*) FILTER (WHERE symbol IS NOT NULL AND symbol <> trim(symbol)) AS padded_symbols,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM listings) d) AS duplicate_rows,
       (SELECT count(*) FROM (SELECT symbol FROM listings WHERE symbol IS NOT NULL
                              GROUP BY symbol HAVING count(*) > 1) r) AS repeated_symbols,
       count(*) FILTER (WHERE status = 'Active') AS active,
       count(*) FILTER (WHERE status = 'Delisted') AS delisted
FROM listings
