-- Final JSON-vendor raw table: per symbol, the bars of the latest accepted
-- run that requested it; a run with any invalid answer is rejected.
WITH answers AS (
    SELECT DISTINCT run_id, symbol, body FROM price_payloads
),
shaped AS (
    SELECT run_id, symbol,
           CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN from_json(body, '["JSON"]') END AS elements
    FROM answers
),
verdict AS (
    SELECT run_id, symbol, elements,
        elements IS NOT NULL
        AND list_bool_and(list_transform(elements, lambda e:
            json_extract_string(e, '$.date') IS NOT NULL
            AND json_extract(e, '$.open') IS NOT NULL AND json_extract(e, '$.high') IS NOT NULL
            AND json_extract(e, '$.low') IS NOT NULL AND json_extract(e, '$.close') IS NOT NULL
            AND json_extract(e, '$.adjClose') IS NOT NULL AND json_extract(e, '$.volume') IS NOT NULL)) IS NOT FALSE
        AND len(list_distinct(list_transform(elements, lambda e: substr(json_extract_string(e, '$.date'), 1, 10)))) = len(elements)
        AS valid
    FROM shaped
),
rejected AS (SELECT DISTINCT run_id FROM verdict WHERE NOT valid),
requests AS (
    SELECT run_id, started_at, UNNEST(list_distinct(requested)) AS symbol
    FROM fetch_runs
    WHERE feed = 'price_payloads' AND run_id NOT IN (SELECT run_id FROM rejected)
),
winners AS (
    SELECT symbol, run_id FROM (
        SELECT symbol, run_id, ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY started_at DESC, run_id DESC) AS rn
        FROM requests WHERE symbol IS NOT NULL
    ) WHERE rn = 1
),
bars AS (
    SELECT v.symbol, UNNEST(v.elements) AS e
    FROM verdict v JOIN winners w ON v.run_id = w.run_id AND v.symbol = w.symbol
    WHERE v.valid
),
load_time AS (
    SELECT max(fetched_at) AS load_at FROM (
        SELECT fetched_at FROM price_frames
        UNION ALL SELECT fetched_at FROM price_payloads
        UNION ALL SELECT fetched_at FROM macro_payloads
    )
)
SELECT DISTINCT symbol,
    CAST(substr(json_extract_string(e, '$.date'), 1, 10) AS DATE) AS price_date,
    TRY_CAST(json_extract_string(e, '$.open') AS DECIMAL(38, 18)) AS open,
    TRY_CAST(json_extract_string(e, '$.high') AS DECIMAL(38, 18)) AS high,
    TRY_CAST(json_extract_string(e, '$.low') AS DECIMAL(38, 18)) AS low,
    TRY_CAST(json_extract_string(e, '$.close') AS DECIMAL(38, 18)) AS close,
    TRY_CAST(json_extract_string(e, '$.adjClose') AS DECIMAL(38, 18)) AS adjusted_close,
    TRY_CAST(TRY_CAST(json_extract_string(e, '$.volume') AS DECIMAL(38, 6)) AS BIGINT) AS volume,
    (SELECT load_at FROM load_time) AS ingested_at
FROM bars
