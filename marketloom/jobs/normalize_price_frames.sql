-- Every distinct landed frame row in the raw bar layout.
SELECT run_id, symbol, fetched_at, price_date, open, high, low, close, adjusted_close, volume
FROM (
    SELECT DISTINCT
        run_id, symbol, fetched_at, bar_date,
        CAST(bar_date AS DATE) AS price_date,
        CASE WHEN isnan(open) THEN NULL ELSE TRY_CAST(CAST(open AS VARCHAR) AS DECIMAL(38, 18)) END AS open,
        CASE WHEN isnan(high) THEN NULL ELSE TRY_CAST(CAST(high AS VARCHAR) AS DECIMAL(38, 18)) END AS high,
        CASE WHEN isnan(low) THEN NULL ELSE TRY_CAST(CAST(low AS VARCHAR) AS DECIMAL(38, 18)) END AS low,
        CASE WHEN isnan(close) THEN NULL ELSE TRY_CAST(CAST(close AS VARCHAR) AS DECIMAL(38, 18)) END AS close,
        CASE WHEN isnan(adj_close) THEN NULL ELSE TRY_CAST(CAST(adj_close AS VARCHAR) AS DECIMAL(38, 18)) END AS adjusted_close,
        CASE WHEN isnan(volume) THEN NULL ELSE TRY_CAST(trunc(volume) AS BIGINT) END AS volume
    FROM price_frames
)
