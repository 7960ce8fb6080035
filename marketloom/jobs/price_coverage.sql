-- Per vendor and symbol: staged span, bars, NULL closes and missing trading days.
WITH f_bars AS (
    SELECT DISTINCT
        run_id,
        symbol,
        CAST(bar_date AS DATE) AS price_date,
        CASE WHEN isnan(open) THEN NULL ELSE TRY_CAST(CAST(open AS VARCHAR) AS DECIMAL(38, 18)) END AS open,
        CASE WHEN isnan(high) THEN NULL ELSE TRY_CAST(CAST(high AS VARCHAR) AS DECIMAL(38, 18)) END AS high,
        CASE WHEN isnan(low) THEN NULL ELSE TRY_CAST(CAST(low AS VARCHAR) AS DECIMAL(38, 18)) END AS low,
        CASE WHEN isnan(close) THEN NULL ELSE TRY_CAST(CAST(close AS VARCHAR) AS DECIMAL(38, 18)) END AS close,
        CASE WHEN isnan(adj_close) THEN NULL ELSE TRY_CAST(CAST(adj_close AS VARCHAR) AS DECIMAL(38, 18)) END AS adjusted_close,
        CASE WHEN isnan(volume) THEN NULL ELSE TRY_CAST(trunc(volume) AS BIGINT) END AS volume
    FROM price_frames
),
f_rejected AS (
    SELECT DISTINCT run_id
    FROM f_bars
    GROUP BY run_id, symbol, price_date
    HAVING COUNT(*) > 1
),
f_requests AS (
    SELECT run_id, started_at, UNNEST(list_distinct(requested)) AS symbol
    FROM fetch_runs
    WHERE feed = 'price_frames' AND run_id NOT IN (SELECT run_id FROM f_rejected)
),
f_winners AS (
    SELECT symbol, run_id
    FROM (
        SELECT symbol, run_id,
               ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY started_at DESC, run_id DESC) AS rn
        FROM f_requests
        WHERE symbol IS NOT NULL
    )
    WHERE rn = 1
),
f_load_time AS (
    SELECT max(fetched_at) AS load_at
    FROM (
        SELECT fetched_at FROM price_frames
        UNION ALL SELECT fetched_at FROM price_payloads
        UNION ALL SELECT fetched_at FROM macro_payloads
    )
),
f_raw AS (
SELECT b.symbol, b.price_date, b.open, b.high, b.low, b.close, b.adjusted_close, b.volume,
       (SELECT load_at FROM f_load_time) AS ingested_at
FROM f_bars b
JOIN f_winners w ON b.run_id = w.run_id AND b.symbol = w.symbol
),
p_answers AS (
    SELECT DISTINCT run_id, symbol, body FROM price_payloads
),
p_shaped AS (
    SELECT run_id, symbol,
           CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN from_json(body, '["JSON"]') END AS elements
    FROM p_answers
),
p_verdict AS (
    SELECT run_id, symbol, elements,
        elements IS NOT NULL
        AND list_bool_and(list_transform(elements, lambda e:
            json_extract_string(e, '$.date') IS NOT NULL
            AND json_extract(e, '$.open') IS NOT NULL AND json_extract(e, '$.high') IS NOT NULL
            AND json_extract(e, '$.low') IS NOT NULL AND json_extract(e, '$.close') IS NOT NULL
            AND json_extract(e, '$.adjClose') IS NOT NULL AND json_extract(e, '$.volume') IS NOT NULL)) IS NOT FALSE
        AND len(list_distinct(list_transform(elements, lambda e: substr(json_extract_string(e, '$.date'), 1, 10)))) = len(elements)
        AS valid
    FROM p_shaped
),
p_rejected AS (SELECT DISTINCT run_id FROM p_verdict WHERE NOT valid),
p_requests AS (
    SELECT run_id, started_at, UNNEST(list_distinct(requested)) AS symbol
    FROM fetch_runs
    WHERE feed = 'price_payloads' AND run_id NOT IN (SELECT run_id FROM p_rejected)
),
p_winners AS (
    SELECT symbol, run_id FROM (
        SELECT symbol, run_id, ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY started_at DESC, run_id DESC) AS rn
        FROM p_requests WHERE symbol IS NOT NULL
    ) WHERE rn = 1
),
p_bars AS (
    SELECT v.symbol, UNNEST(v.elements) AS e
    FROM p_verdict v JOIN p_winners w ON v.run_id = w.run_id AND v.symbol = w.symbol
    WHERE v.valid
),
p_load_time AS (
    SELECT max(fetched_at) AS load_at FROM (
        SELECT fetched_at FROM price_frames
        UNION ALL SELECT fetched_at FROM price_payloads
        UNION ALL SELECT fetched_at FROM macro_payloads
    )
),
p_raw AS (
SELECT DISTINCT symbol,
    CAST(substr(json_extract_string(e, '$.date'), 1, 10) AS DATE) AS price_date,
    TRY_CAST(json_extract_string(e, '$.open') AS DECIMAL(38, 18)) AS open,
    TRY_CAST(json_extract_string(e, '$.high') AS DECIMAL(38, 18)) AS high,
    TRY_CAST(json_extract_string(e, '$.low') AS DECIMAL(38, 18)) AS low,
    TRY_CAST(json_extract_string(e, '$.close') AS DECIMAL(38, 18)) AS close,
    TRY_CAST(json_extract_string(e, '$.adjClose') AS DECIMAL(38, 18)) AS adjusted_close,
    TRY_CAST(TRY_CAST(json_extract_string(e, '$.volume') AS DECIMAL(38, 6)) AS BIGINT) AS volume,
    (SELECT load_at FROM p_load_time) AS ingested_at
FROM p_bars
),
staged AS (
SELECT 'yahoo' AS source, symbol, price_date, open, high, low, close, adjusted_close, volume FROM f_raw
UNION ALL
SELECT 'tiingo' AS source, symbol, price_date, open, high, low, close, adjusted_close, volume FROM p_raw
)
,
calendar AS (
    SELECT source, price_date, ROW_NUMBER() OVER (PARTITION BY source ORDER BY price_date) AS pos
    FROM (SELECT DISTINCT source, price_date FROM staged)
),
spans AS (
    SELECT source, symbol, min(price_date) AS first_date, max(price_date) AS last_date, COUNT(*) AS bars,
           COUNT(*) FILTER (WHERE adjusted_close IS NULL) AS null_closes
    FROM staged GROUP BY source, symbol
)
SELECT s.source, s.symbol, s.first_date, s.last_date, CAST(s.bars AS BIGINT) AS bars, CAST(s.null_closes AS BIGINT) AS null_closes,
       CAST(l.pos - f.pos + 1 - s.bars AS BIGINT) AS missing_days
FROM spans s
JOIN calendar f ON f.source = s.source AND f.price_date = s.first_date
JOIN calendar l ON l.source = s.source AND l.price_date = s.last_date
