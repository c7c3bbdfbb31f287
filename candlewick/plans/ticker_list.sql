-- ticker_list: reference statement of the query for DuckDB over the landed tables.
SELECT CAST(row_number() OVER (ORDER BY symbol COLLATE C) AS INTEGER) AS position, symbol
FROM listings WHERE symbol IS NOT NULL
