-- Every feature of every month standardised with the training statistics.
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
),
market_features AS (
SELECT s.symbol, s.month_end, m.monthly_return, v.volatility, i.month_close AS index_level
FROM spine s
LEFT JOIN monthly m ON s.symbol = m.symbol AND s.month_end = m.month_end
LEFT JOIN volatility v ON s.symbol = v.symbol AND s.month_end = v.month_end
LEFT JOIN (SELECT month_end, month_close FROM month_close WHERE symbol = '^VLTX') i ON s.month_end = i.month_end
),
m_answers AS (
    SELECT DISTINCT run_id, series_id, body FROM macro_payloads
),
m_shaped AS (
    SELECT run_id, series_id,
        CASE WHEN json_valid(body) AND json_type(json_extract(body, '$.observations')) = 'ARRAY'
             THEN from_json(json_extract(body, '$.observations'), '["JSON"]') END AS elements
    FROM m_answers
),
m_verdict AS (
    SELECT run_id, series_id, elements,
        elements IS NOT NULL
        AND list_bool_and(list_transform(elements, lambda e: json_extract_string(e, '$.date') IS NOT NULL AND json_extract(e, '$.value') IS NOT NULL)) IS NOT FALSE
        AND list_bool_and(list_transform(elements, lambda e:
              coalesce(json_extract_string(e, '$.value') = '.', FALSE)
              OR coalesce(regexp_full_match(json_extract_string(e, '$.value'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), FALSE))) IS NOT FALSE
        AND len(list_distinct(list_transform(elements, lambda e: substr(json_extract_string(e, '$.date'), 1, 10)))) = len(elements)
        AS valid
    FROM m_shaped
),
m_rejected AS (SELECT DISTINCT run_id FROM m_verdict WHERE NOT valid),
m_requests AS (
    SELECT run_id, started_at, UNNEST(list_distinct(requested)) AS series_id
    FROM fetch_runs
    WHERE feed = 'macro_payloads' AND run_id NOT IN (SELECT run_id FROM m_rejected)
),
m_winners AS (
    SELECT series_id, run_id FROM (
        SELECT series_id, run_id, ROW_NUMBER() OVER (PARTITION BY series_id ORDER BY started_at DESC, run_id DESC) AS rn
        FROM m_requests WHERE series_id IS NOT NULL
    ) WHERE rn = 1
),
m_obs AS (
    SELECT v.series_id, UNNEST(v.elements) AS e
    FROM m_verdict v JOIN m_winners w ON v.run_id = w.run_id AND v.series_id = w.series_id
    WHERE v.valid
),
m_load_time AS (
    SELECT max(fetched_at) AS load_at FROM (
        SELECT fetched_at FROM price_frames
        UNION ALL SELECT fetched_at FROM price_payloads
        UNION ALL SELECT fetched_at FROM macro_payloads
    )
),
m_raw AS (
SELECT DISTINCT series_id,
    CAST(substr(json_extract_string(e, '$.date'), 1, 10) AS DATE) AS observation_date,
    CAST(json_extract_string(e, '$.value') AS DECIMAL(38, 18)) AS value,
    (SELECT load_at FROM m_load_time) AS ingested_at
FROM m_obs
WHERE json_extract_string(e, '$.value') <> '.'
),
x_series AS (
    SELECT series_id, change_transform FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY series_id ORDER BY added_at, series_name NULLS LAST) AS rn
        FROM series_catalog WHERE series_id IS NOT NULL
    ) WHERE rn = 1 AND series_name IS NOT NULL AND category IS NOT NULL AND frequency IS NOT NULL
),
x_history AS (
    SELECT r.series_id, r.observation_date AS full_date, CAST(r.value AS DOUBLE) AS value
    FROM m_raw r JOIN x_series s ON r.series_id = s.series_id
),
x_spine AS (
    SELECT CAST(last_day(m) AS DATE) AS month_end
    FROM (SELECT UNNEST(generate_series(CAST(date_trunc('month', min(full_date)) AS TIMESTAMP),
                                        CAST(date_trunc('month', max(full_date)) AS TIMESTAMP), INTERVAL 1 MONTH)) AS m
          FROM x_history)
),
x_monthly AS (
    SELECT series_id, CAST(last_day(full_date) AS DATE) AS month_end, arg_max(value, full_date) AS level
    FROM x_history WHERE value IS NOT NULL GROUP BY 1, 2
),
x_levels AS (
    SELECT k.series_id, sp.month_end, m.level
    FROM (SELECT DISTINCT series_id FROM x_history) k CROSS JOIN x_spine sp
    LEFT JOIN x_monthly m ON m.series_id = k.series_id AND m.month_end = sp.month_end
),
x_filled AS (
    SELECT series_id, month_end, level,
        last_value(level IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY month_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_level
    FROM x_levels
),
x_changes AS (
    SELECT f.series_id, f.month_end, f.level, f.filled_level,
        CASE WHEN CASE WHEN f.series_id IN ('PRATE01', 'UNEMP01', 'BYLD10') THEN 'difference' WHEN f.series_id IN ('CPIDX01', 'IOUTP01', 'NFJOB01', 'MSUP02') THEN 'log_growth' ELSE coalesce(s.change_transform, 'difference') END = 'log_growth'
             THEN CASE WHEN f.filled_level > 0 AND lag(f.filled_level) OVER w > 0 THEN ln(f.filled_level) - ln(lag(f.filled_level) OVER w) END
             ELSE f.filled_level - lag(f.filled_level) OVER w END AS change
    FROM x_filled f LEFT JOIN x_series s ON f.series_id = s.series_id
    WINDOW w AS (PARTITION BY f.series_id ORDER BY f.month_end)
),
x_lagged AS (
    SELECT series_id, month_end,
        lag(filled_level) OVER w AS lag_level, lag(change) OVER w AS lag_change
    FROM x_changes
    WINDOW w AS (PARTITION BY series_id ORDER BY month_end)
),
macro_wide AS (
    SELECT month_end,
        max(lag_level) FILTER (WHERE series_id = 'PRATE01') AS lag_level_PRATE01,
        max(lag_level) FILTER (WHERE series_id = 'CPIDX01') AS lag_level_CPIDX01,
        max(lag_level) FILTER (WHERE series_id = 'UNEMP01') AS lag_level_UNEMP01,
        max(lag_level) FILTER (WHERE series_id = 'BYLD10') AS lag_level_BYLD10,
        max(lag_level) FILTER (WHERE series_id = 'IOUTP01') AS lag_level_IOUTP01,
        max(lag_level) FILTER (WHERE series_id = 'NFJOB01') AS lag_level_NFJOB01,
        max(lag_level) FILTER (WHERE series_id = 'MSUP02') AS lag_level_MSUP02,
        max(lag_change) FILTER (WHERE series_id = 'PRATE01') AS lag_change_PRATE01,
        max(lag_change) FILTER (WHERE series_id = 'CPIDX01') AS lag_change_CPIDX01,
        max(lag_change) FILTER (WHERE series_id = 'UNEMP01') AS lag_change_UNEMP01,
        max(lag_change) FILTER (WHERE series_id = 'BYLD10') AS lag_change_BYLD10,
        max(lag_change) FILTER (WHERE series_id = 'IOUTP01') AS lag_change_IOUTP01,
        max(lag_change) FILTER (WHERE series_id = 'NFJOB01') AS lag_change_NFJOB01,
        max(lag_change) FILTER (WHERE series_id = 'MSUP02') AS lag_change_MSUP02
    FROM x_lagged GROUP BY month_end
),
joined AS (
    SELECT f.month_end, f.monthly_return AS spy_return, f.volatility AS spy_volatility, f.index_level AS vix,
           w.lag_level_PRATE01, w.lag_level_CPIDX01, w.lag_level_UNEMP01, w.lag_level_BYLD10, w.lag_level_IOUTP01, w.lag_level_NFJOB01, w.lag_level_MSUP02, w.lag_change_PRATE01, w.lag_change_CPIDX01, w.lag_change_UNEMP01, w.lag_change_BYLD10, w.lag_change_IOUTP01, w.lag_change_NFJOB01, w.lag_change_MSUP02,
           lead(f.monthly_return) OVER (ORDER BY f.month_end) AS target_next_month_return
    FROM market_features f JOIN macro_wide w ON f.month_end = w.month_end
    WHERE f.symbol = 'BRDX'
),
dataset AS (
    SELECT * FROM joined
    WHERE spy_return IS NOT NULL AND spy_volatility IS NOT NULL AND vix IS NOT NULL AND lag_level_PRATE01 IS NOT NULL AND lag_level_CPIDX01 IS NOT NULL AND lag_level_UNEMP01 IS NOT NULL AND lag_level_BYLD10 IS NOT NULL AND lag_level_IOUTP01 IS NOT NULL AND lag_level_NFJOB01 IS NOT NULL AND lag_level_MSUP02 IS NOT NULL AND lag_change_PRATE01 IS NOT NULL AND lag_change_CPIDX01 IS NOT NULL AND lag_change_UNEMP01 IS NOT NULL AND lag_change_BYLD10 IS NOT NULL AND lag_change_IOUTP01 IS NOT NULL AND lag_change_NFJOB01 IS NOT NULL AND lag_change_MSUP02 IS NOT NULL AND target_next_month_return IS NOT NULL
),
split AS (
    SELECT month_end, CASE WHEN ROW_NUMBER() OVER (ORDER BY month_end) <= floor(0.8 * COUNT(*) OVER ()) THEN 'train' ELSE 'test' END AS split
    FROM dataset
),
long AS (
    SELECT d.month_end, s.split, u.feature, u.value
    FROM dataset d JOIN split s ON d.month_end = s.month_end,
    LATERAL (SELECT UNNEST(['spy_return', 'spy_volatility', 'vix', 'lag_level_PRATE01', 'lag_level_CPIDX01', 'lag_level_UNEMP01', 'lag_level_BYLD10', 'lag_level_IOUTP01', 'lag_level_NFJOB01', 'lag_level_MSUP02', 'lag_change_PRATE01', 'lag_change_CPIDX01', 'lag_change_UNEMP01', 'lag_change_BYLD10', 'lag_change_IOUTP01', 'lag_change_NFJOB01', 'lag_change_MSUP02']) AS feature,
                    UNNEST([d.spy_return, d.spy_volatility, d.vix, d.lag_level_PRATE01, d.lag_level_CPIDX01, d.lag_level_UNEMP01, d.lag_level_BYLD10, d.lag_level_IOUTP01, d.lag_level_NFJOB01, d.lag_level_MSUP02, d.lag_change_PRATE01, d.lag_change_CPIDX01, d.lag_change_UNEMP01, d.lag_change_BYLD10, d.lag_change_IOUTP01, d.lag_change_NFJOB01, d.lag_change_MSUP02]) AS value) u
),
stats AS (
    SELECT feature, avg(value) AS mean, CASE WHEN stddev_pop(value) = 0 THEN 1.0 ELSE stddev_pop(value) END AS scale
    FROM long WHERE split = 'train' GROUP BY feature
)
SELECT l.month_end, l.split, l.feature, (l.value - s.mean) / s.scale AS scaled_value FROM long l JOIN stats s ON l.feature = s.feature
