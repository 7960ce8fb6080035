-- Final frame-vendor raw table: for every symbol, the bars of the latest
-- accepted fetch run that requested it.  A run is rejected when one of its
-- frames holds a calendar date twice with different values.
WITH bars AS (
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
rejected AS (
    SELECT DISTINCT run_id
    FROM bars
    GROUP BY run_id, symbol, price_date
    HAVING COUNT(*) > 1
),
requests AS (
    SELECT run_id, started_at, UNNEST(list_distinct(requested)) AS symbol
    FROM fetch_runs
    WHERE feed = 'price_frames' AND run_id NOT IN (SELECT run_id FROM rejected)
),
winners AS (
    SELECT symbol, run_id
    FROM (
        SELECT symbol, run_id,
               ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY started_at DESC, run_id DESC) AS rn
        FROM requests
        WHERE symbol IS NOT NULL
    )
    WHERE rn = 1
),
load_time AS (
    SELECT max(fetched_at) AS load_at
    FROM (
        SELECT fetched_at FROM price_frames
        UNION ALL SELECT fetched_at FROM price_payloads
        UNION ALL SELECT fetched_at FROM macro_payloads
    )
)
SELECT b.symbol, b.price_date, b.open, b.high, b.low, b.close, b.adjusted_close, b.volume,
       (SELECT load_at FROM load_time) AS ingested_at
FROM bars b
JOIN winners w ON b.run_id = w.run_id AND b.symbol = w.symbol
