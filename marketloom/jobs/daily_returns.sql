-- Daily returns on each symbol's calendar joined with the index's, unfilled.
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
assets AS (
    SELECT DISTINCT symbol FROM asset_catalog WHERE symbol IS NOT NULL
),
prices AS (
    SELECT r.symbol, r.price_date AS full_date, CAST(r.adjusted_close AS DOUBLE) AS price
    FROM f_raw r JOIN assets a ON r.symbol = a.symbol
    WHERE r.adjusted_close IS NOT NULL
),
idx AS (
    SELECT full_date FROM prices WHERE symbol = '^VLTX'
),
bounds AS (
    SELECT p.symbol,
        CASE WHEN p.symbol = '^VLTX' OR (SELECT min(full_date) FROM idx) IS NULL THEN min(p.full_date)
             ELSE least(min(p.full_date), (SELECT min(full_date) FROM idx)) END AS first_date,
        CASE WHEN p.symbol = '^VLTX' OR (SELECT max(full_date) FROM idx) IS NULL THEN max(p.full_date)
             ELSE greatest(max(p.full_date), (SELECT max(full_date) FROM idx)) END AS last_date
    FROM prices p GROUP BY p.symbol
),
spine AS (
    SELECT symbol, CAST(last_day(m) AS DATE) AS month_end
    FROM (SELECT symbol, UNNEST(generate_series(CAST(date_trunc('month', first_date) AS TIMESTAMP),
                                                CAST(date_trunc('month', last_date) AS TIMESTAMP), INTERVAL 1 MONTH)) AS m
          FROM bounds)
),
calendar AS (
    SELECT symbol, full_date FROM prices
    UNION
    SELECT b.symbol, i.full_date FROM bounds b, idx i WHERE b.symbol <> '^VLTX'
),
daily AS (
    SELECT c.symbol, c.full_date,
        CASE WHEN lag(p.price) OVER w = 0 THEN NULL ELSE p.price / lag(p.price) OVER w - 1 END AS daily_return
    FROM calendar c LEFT JOIN prices p ON c.symbol = p.symbol AND c.full_date = p.full_date
    WINDOW w AS (PARTITION BY c.symbol ORDER BY c.full_date)
),
closes AS (
    SELECT symbol, CAST(last_day(full_date) AS DATE) AS month_end, arg_max(price, full_date) AS month_close
    FROM prices GROUP BY 1, 2
),
month_close AS (
    SELECT s.symbol, s.month_end, c.month_close
    FROM spine s LEFT JOIN closes c ON s.symbol = c.symbol AND s.month_end = c.month_end
),
monthly AS (
    SELECT symbol, month_end,
        CASE WHEN lag(month_close) OVER w = 0 THEN NULL ELSE month_close / lag(month_close) OVER w - 1 END AS monthly_return
    FROM month_close
    WINDOW w AS (PARTITION BY symbol ORDER BY month_end)
),
vol AS (
    SELECT symbol, CAST(last_day(full_date) AS DATE) AS month_end, stddev_samp(daily_return) * sqrt(21) AS volatility
    FROM daily WHERE daily_return IS NOT NULL GROUP BY 1, 2
),
volatility AS (
    SELECT s.symbol, s.month_end, v.volatility
    FROM spine s LEFT JOIN vol v ON s.symbol = v.symbol AND s.month_end = v.month_end
)
SELECT symbol, full_date, daily_return FROM daily
