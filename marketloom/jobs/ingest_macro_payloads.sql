-- Final raw observation table: per series, the non-marker observations of
-- the latest accepted run that requested it.
WITH answers AS (
    SELECT DISTINCT run_id, series_id, body FROM macro_payloads
),
shaped AS (
    SELECT run_id, series_id,
        CASE WHEN json_valid(body) AND json_type(json_extract(body, '$.observations')) = 'ARRAY'
             THEN from_json(json_extract(body, '$.observations'), '["JSON"]') END AS elements
    FROM answers
),
verdict AS (
    SELECT run_id, series_id, elements,
        elements IS NOT NULL
        AND list_bool_and(list_transform(elements, lambda e: json_extract_string(e, '$.date') IS NOT NULL AND json_extract(e, '$.value') IS NOT NULL)) IS NOT FALSE
        AND list_bool_and(list_transform(elements, lambda e:
              coalesce(json_extract_string(e, '$.value') = '.', FALSE)
              OR coalesce(regexp_full_match(json_extract_string(e, '$.value'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), FALSE))) IS NOT FALSE
        AND len(list_distinct(list_transform(elements, lambda e: substr(json_extract_string(e, '$.date'), 1, 10)))) = len(elements)
        AS valid
    FROM shaped
),
rejected AS (SELECT DISTINCT run_id FROM verdict WHERE NOT valid),
requests AS (
    SELECT run_id, started_at, UNNEST(list_distinct(requested)) AS series_id
    FROM fetch_runs
    WHERE feed = 'macro_payloads' AND run_id NOT IN (SELECT run_id FROM rejected)
),
winners AS (
    SELECT series_id, run_id FROM (
        SELECT series_id, run_id, ROW_NUMBER() OVER (PARTITION BY series_id ORDER BY started_at DESC, run_id DESC) AS rn
        FROM requests WHERE series_id IS NOT NULL
    ) WHERE rn = 1
),
obs AS (
    SELECT v.series_id, UNNEST(v.elements) AS e
    FROM verdict v JOIN winners w ON v.run_id = w.run_id AND v.series_id = w.series_id
    WHERE v.valid
),
load_time AS (
    SELECT max(fetched_at) AS load_at FROM (
        SELECT fetched_at FROM price_frames
        UNION ALL SELECT fetched_at FROM price_payloads
        UNION ALL SELECT fetched_at FROM macro_payloads
    )
)
SELECT DISTINCT series_id,
    CAST(substr(json_extract_string(e, '$.date'), 1, 10) AS DATE) AS observation_date,
    CAST(json_extract_string(e, '$.value') AS DECIMAL(38, 18)) AS value,
    (SELECT load_at FROM load_time) AS ingested_at
FROM obs
WHERE json_extract_string(e, '$.value') <> '.'
