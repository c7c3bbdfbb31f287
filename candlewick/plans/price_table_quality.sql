-- price_table_quality: reference statement of the query for DuckDB over the landed tables.
WITH per_row AS (
    SELECT date, open, high, low, close, adj_close, volume, symbol, count(*) AS n
    FROM price_rows GROUP BY ALL
),
flagged AS (
    SELECT symbol, n,
           CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$')
                THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS d,
           (date IS NULL AND open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL
            AND adj_close IS NULL AND volume IS NULL AND symbol IS NULL) AS all_null,
           (coalesce(isnan(open), false) OR coalesce(isnan(high), false) OR coalesce(isnan(low), false)
            OR coalesce(isnan(close), false) OR coalesce(isnan(adj_close), false)) AS has_nan
    FROM per_row
),
per_day AS (
    SELECT symbol, d, sum(n) AS rows, sum(CASE WHEN all_null THEN n ELSE 0 END) AS all_null_rows,
           sum(CASE WHEN has_nan THEN n ELSE 0 END) AS nan_rows, sum(n - 1) AS dups
    FROM flagged GROUP BY symbol, d
)
SELECT symbol, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(all_null_rows) AS BIGINT) AS all_null_rows,
       CAST(sum(CASE WHEN d IS NULL THEN rows ELSE 0 END) AS BIGINT) AS bad_date_rows,
       CAST(sum(nan_rows) AS BIGINT) AS nan_rows, CAST(sum(dups) AS BIGINT) AS duplicate_rows,
       CAST(count(*) FILTER (WHERE symbol IS NOT NULL AND d IS NOT NULL AND rows > 1) AS BIGINT) AS repeated_keys
FROM per_day GROUP BY symbol
