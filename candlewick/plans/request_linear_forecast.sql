-- request_linear_forecast: reference statement of the query for DuckDB over the landed tables.
WITH rows AS (
    SELECT download_id AS request_id, symbol, CAST(date AS DATE) AS date,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
           AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
           AND volume IS NOT NULL
           AND (NOT bool_or(adj_close IS NOT NULL) OVER (PARTITION BY download_id)
                OR (adj_close IS NOT NULL AND NOT isnan(adj_close))) AS complete
    FROM history_files
),
pair_rows AS (
    SELECT *,
           lag(close) OVER (PARTITION BY request_id ORDER BY date) AS prev_close,
           lead(close) OVER (PARTITION BY request_id ORDER BY date) AS target,
           last_value(close) OVER (PARTITION BY request_id ORDER BY date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_close,
           max(date) OVER (PARTITION BY request_id) AS last_date
    FROM rows
),
pairs AS (
    SELECT request_id, symbol, date, close, prev_close, target, last_close, last_date
    FROM pair_rows WHERE complete AND prev_close IS NOT NULL AND target IS NOT NULL
),
split AS (
    SELECT *,
           CASE WHEN row_number() OVER (PARTITION BY request_id ORDER BY date) > n - ceil(0.2 * n)
                THEN 'test' ELSE 'train' END AS part
    FROM (SELECT *, count(*) OVER (PARTITION BY request_id) AS n FROM pairs) counted
    WHERE n >= 10
),
fit AS (
    SELECT request_id,
           CASE WHEN min(prev_close) = max(prev_close) THEN 0.0 ELSE regr_slope(target, prev_close) END AS slope,
           CASE WHEN min(prev_close) = max(prev_close) THEN avg(target)
                ELSE regr_intercept(target, prev_close) END AS intercept
    FROM split WHERE part = 'train' GROUP BY request_id
),
scores AS (
    SELECT s.request_id,
           CASE WHEN min(s.target) = max(s.target)
                THEN CASE WHEN sum((s.target - (f.intercept + f.slope * s.prev_close)) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
                ELSE 1 - sum((s.target - (f.intercept + f.slope * s.prev_close)) ^ 2)
                         / sum((s.target - m.mean_y) ^ 2) END AS r2
    FROM split s JOIN fit f USING (request_id)
    JOIN (SELECT request_id, avg(target) AS mean_y FROM split WHERE part = 'test' GROUP BY request_id) m USING (request_id)
    WHERE s.part = 'test' GROUP BY s.request_id
),
newest AS (
    SELECT request_id, any_value(symbol) AS symbol, arg_max(close, date) AS x,
           any_value(last_close) AS current_close, any_value(last_date) AS last_date
    FROM split GROUP BY request_id
)
SELECT n.request_id, n.symbol, f.intercept + f.slope * n.x AS prediction, s.r2, n.current_close,
       CASE WHEN n.current_close = 0 THEN NULL
            ELSE (f.intercept + f.slope * n.x - n.current_close) / n.current_close * 100 END AS change_pct,
       CAST(n.last_date + INTERVAL 1 DAY AS DATE) AS forecast_date
FROM newest n JOIN fit f USING (request_id) JOIN scores s USING (request_id)
