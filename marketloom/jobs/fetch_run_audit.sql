-- Per fetch run: verdict, requested and landed keys, rows loaded.
WITH frames AS (
    SELECT DISTINCT run_id, symbol AS key, CAST(bar_date AS DATE) AS price_date,
        CASE WHEN isnan(open) THEN NULL ELSE TRY_CAST(CAST(open AS VARCHAR) AS DECIMAL(38, 18)) END AS open,
        CASE WHEN isnan(high) THEN NULL ELSE TRY_CAST(CAST(high AS VARCHAR) AS DECIMAL(38, 18)) END AS high,
        CASE WHEN isnan(low) THEN NULL ELSE TRY_CAST(CAST(low AS VARCHAR) AS DECIMAL(38, 18)) END AS low,
        CASE WHEN isnan(close) THEN NULL ELSE TRY_CAST(CAST(close AS VARCHAR) AS DECIMAL(38, 18)) END AS close,
        CASE WHEN isnan(adj_close) THEN NULL ELSE TRY_CAST(CAST(adj_close AS VARCHAR) AS DECIMAL(38, 18)) END AS adjusted_close,
        CASE WHEN isnan(volume) THEN NULL ELSE TRY_CAST(trunc(volume) AS BIGINT) END AS volume
    FROM price_frames
),
frame_stats AS (
    SELECT 'price_frames' AS feed, run_id, key, COUNT(DISTINCT price_date) AS n,
        max(CASE WHEN cnt > 1 THEN 1 ELSE 0 END) AS faulty
    FROM (SELECT run_id, key, price_date, COUNT(*) OVER (PARTITION BY run_id, key, price_date) AS cnt FROM frames)
    GROUP BY run_id, key
),
p_answers AS (
    SELECT DISTINCT run_id, symbol AS key, body FROM price_payloads
),
p_shaped AS (
    SELECT run_id, key,
        CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN from_json(body, '["JSON"]') END AS elements
    FROM p_answers
),
p_stats AS (
    SELECT 'price_payloads' AS feed, run_id, key, coalesce(len(elements), 0) AS n,
        CASE WHEN elements IS NOT NULL
            AND coalesce(list_bool_and(list_transform(elements, lambda e:
                json_extract_string(e, '$.date') IS NOT NULL
                AND json_extract(e, '$.open') IS NOT NULL AND json_extract(e, '$.high') IS NOT NULL
                AND json_extract(e, '$.low') IS NOT NULL AND json_extract(e, '$.close') IS NOT NULL
                AND json_extract(e, '$.adjClose') IS NOT NULL AND json_extract(e, '$.volume') IS NOT NULL)), TRUE)
            AND len(list_distinct(list_transform(elements, lambda e: substr(json_extract_string(e, '$.date'), 1, 10)))) = len(elements)
        THEN 0 ELSE 1 END AS faulty
    FROM p_shaped
),
m_answers AS (
    SELECT DISTINCT run_id, series_id AS key, body FROM macro_payloads
),
m_shaped AS (
    SELECT run_id, key,
        CASE WHEN json_valid(body) AND json_type(json_extract(body, '$.observations')) = 'ARRAY'
             THEN from_json(json_extract(body, '$.observations'), '["JSON"]') END AS elements
    FROM m_answers
),
m_stats AS (
    SELECT 'macro_payloads' AS feed, run_id, key,
        coalesce(len(list_filter(elements, lambda e: coalesce(json_extract_string(e, '$.value') <> '.', TRUE))), 0) AS n,
        CASE WHEN elements IS NOT NULL
            AND coalesce(list_bool_and(list_transform(elements, lambda e:
                json_extract_string(e, '$.date') IS NOT NULL AND json_extract(e, '$.value') IS NOT NULL)), TRUE)
            AND coalesce(list_bool_and(list_transform(elements, lambda e:
                coalesce(json_extract_string(e, '$.value') = '.', FALSE)
                OR coalesce(regexp_full_match(json_extract_string(e, '$.value'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), FALSE))), TRUE)
            AND len(list_distinct(list_transform(elements, lambda e: substr(json_extract_string(e, '$.date'), 1, 10)))) = len(elements)
        THEN 0 ELSE 1 END AS faulty
    FROM m_shaped
),
stats AS (
    SELECT * FROM frame_stats UNION ALL SELECT * FROM p_stats UNION ALL SELECT * FROM m_stats
),
runs AS (
    SELECT r.run_id, r.feed, r.started_at, r.requested,
        NOT EXISTS (SELECT 1 FROM stats s WHERE s.run_id = r.run_id AND s.feed = r.feed AND s.faulty = 1) AS accepted
    FROM fetch_runs r
    WHERE r.feed IN ('price_frames', 'price_payloads', 'macro_payloads')
),
requests AS (
    SELECT DISTINCT run_id, feed, accepted, key
    FROM (SELECT run_id, feed, accepted, UNNEST(requested) AS key FROM runs)
    WHERE key IS NOT NULL
),
per_key AS (
    SELECT q.run_id, q.feed, q.accepted, q.key, s.n, s.run_id IS NOT NULL AS landed
    FROM requests q LEFT JOIN stats s ON q.run_id = s.run_id AND q.feed = s.feed AND q.key = s.key
)
SELECT r.run_id, r.feed, r.started_at, r.accepted,
    CAST(count(p.key) AS INTEGER) AS requested_keys,
    CAST(count(p.key) FILTER (WHERE p.landed) AS INTEGER) AS landed_keys,
    CAST(CASE WHEN r.accepted THEN coalesce(sum(p.n), 0) ELSE 0 END AS BIGINT) AS rows_loaded
FROM runs r LEFT JOIN per_key p ON r.run_id = p.run_id AND r.feed = p.feed
GROUP BY r.run_id, r.feed, r.started_at, r.accepted
