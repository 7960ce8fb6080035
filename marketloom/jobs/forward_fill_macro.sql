-- Each series' level carried forward without limit.
WITH m_answers AS (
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
series AS (
    SELECT series_id, change_transform FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY series_id ORDER BY added_at, series_name NULLS LAST) AS rn
        FROM series_catalog WHERE series_id IS NOT NULL
    ) WHERE rn = 1 AND series_name IS NOT NULL AND category IS NOT NULL AND frequency IS NOT NULL
),
history AS (
    SELECT r.series_id, r.observation_date AS full_date, CAST(r.value AS DOUBLE) AS value
    FROM m_raw r JOIN series s ON r.series_id = s.series_id
),
spine AS (
    SELECT CAST(last_day(m) AS DATE) AS month_end
    FROM (SELECT UNNEST(generate_series(CAST(date_trunc('month', min(full_date)) AS TIMESTAMP),
                                        CAST(date_trunc('month', max(full_date)) AS TIMESTAMP), INTERVAL 1 MONTH)) AS m
          FROM history)
),
monthly AS (
    SELECT series_id, CAST(last_day(full_date) AS DATE) AS month_end, arg_max(value, full_date) AS level
    FROM history WHERE value IS NOT NULL GROUP BY 1, 2
),
levels AS (
    SELECT k.series_id, sp.month_end, m.level
    FROM (SELECT DISTINCT series_id FROM history) k CROSS JOIN spine sp
    LEFT JOIN monthly m ON m.series_id = k.series_id AND m.month_end = sp.month_end
),
filled AS (
    SELECT series_id, month_end, level,
        last_value(level IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY month_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_level
    FROM levels
),
changes AS (
    SELECT f.series_id, f.month_end, f.level, f.filled_level,
        CASE WHEN coalesce(s.change_transform, 'difference') = 'log_growth'
             THEN CASE WHEN f.filled_level > 0 AND lag(f.filled_level) OVER w > 0 THEN ln(f.filled_level) - ln(lag(f.filled_level) OVER w) END
             ELSE f.filled_level - lag(f.filled_level) OVER w END AS change
    FROM filled f LEFT JOIN series s ON f.series_id = s.series_id
    WINDOW w AS (PARTITION BY f.series_id ORDER BY f.month_end)
),
lagged AS (
    SELECT series_id, month_end,
        lag(filled_level) OVER w AS lag_level, lag(change) OVER w AS lag_change
    FROM changes
    WINDOW w AS (PARTITION BY series_id ORDER BY month_end)
)
SELECT series_id, month_end, filled_level FROM filled
