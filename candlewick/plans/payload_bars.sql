-- payload_bars: reference statement of the query for DuckDB over the landed tables.
WITH parsed AS (
    SELECT request_id, symbol, requested_at, http_status, body,
           CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
                THEN body::JSON END AS doc
    FROM daily_payloads
),
series AS (
    SELECT *, doc -> '$."Time Series (Daily)"' AS ts FROM parsed
),
entries AS (
    SELECT s.request_id, k.key AS day_key, s.ts -> ('$."' || k.key || '"') AS entry
    FROM series s, LATERAL (SELECT unnest(json_keys(s.ts)) AS key) k
    WHERE json_type(s.ts) = 'OBJECT'
),
checked AS (
    SELECT request_id, day_key, entry,
           regexp_matches(day_key, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
             AND try_strptime(day_key, '%Y-%m-%d') IS NOT NULL
             AND json_type(entry) = 'OBJECT'
             AND json_type(entry -> '$."1. open"') = 'VARCHAR'
             AND json_type(entry -> '$."2. high"') = 'VARCHAR'
             AND json_type(entry -> '$."3. low"') = 'VARCHAR'
             AND json_type(entry -> '$."4. close"') = 'VARCHAR'
             AND json_type(entry -> '$."5. volume"') = 'VARCHAR'
             AND regexp_matches(entry ->> '$."1. open"', '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             AND regexp_matches(entry ->> '$."2. high"', '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             AND regexp_matches(entry ->> '$."3. low"', '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             AND regexp_matches(entry ->> '$."4. close"', '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             AND regexp_matches(entry ->> '$."5. volume"', '^[+-]?[0-9]+$')
             AND try_cast(entry ->> '$."5. volume"' AS BIGINT) IS NOT NULL AS ok
    FROM entries
),
verdict AS (
    SELECT s.request_id, s.symbol, s.requested_at,
           CASE WHEN s.http_status >= 400 THEN 'http_error'
                WHEN s.doc IS NULL THEN 'bad_json'
                WHEN s.ts IS NULL OR json_type(s.ts) = 'NULL' THEN 'no_series'
                WHEN json_type(s.ts) <> 'OBJECT' THEN 'bad_value'
                WHEN coalesce((SELECT bool_and(c.ok) FROM checked c WHERE c.request_id = s.request_id), true)
                     THEN NULL
                ELSE 'bad_value' END AS kind,
           CASE WHEN json_type(s.doc -> '$.Note') = 'VARCHAR' THEN s.doc ->> '$.Note' END AS note_text
    FROM series s
)
SELECT v.request_id, v.symbol, CAST(strptime(c.day_key, '%Y-%m-%d') AS DATE) AS date,
       CAST(c.entry ->> '$."1. open"' AS DOUBLE) AS open, CAST(c.entry ->> '$."2. high"' AS DOUBLE) AS high,
       CAST(c.entry ->> '$."3. low"' AS DOUBLE) AS low, CAST(c.entry ->> '$."4. close"' AS DOUBLE) AS close,
       CAST(c.entry ->> '$."5. volume"' AS BIGINT) AS volume
FROM verdict v JOIN checked c USING (request_id)
WHERE v.kind IS NULL
