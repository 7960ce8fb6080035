-- Value changes of each series between consecutive accepted fetches of it.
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
    SELECT DISTINCT run_id, started_at, series_id FROM (
        SELECT run_id, started_at, UNNEST(requested) AS series_id
        FROM fetch_runs WHERE feed = 'macro_payloads' AND run_id NOT IN (SELECT run_id FROM rejected)
    ) WHERE series_id IS NOT NULL
),
pairs AS (
    SELECT series_id, run_id, lag(run_id) OVER (PARTITION BY series_id ORDER BY started_at, run_id) AS previous_run_id
    FROM requests
),
obs AS (
    SELECT DISTINCT run_id, series_id, observation_date, value FROM (
        SELECT v.run_id, v.series_id,
            CAST(substr(json_extract_string(e, '$.date'), 1, 10) AS DATE) AS observation_date,
            TRY_CAST(json_extract_string(e, '$.value') AS DECIMAL(38, 18)) AS value,
            json_extract_string(e, '$.value') AS raw
        FROM (SELECT run_id, series_id, UNNEST(elements) AS e FROM verdict WHERE valid) v
    ) WHERE raw <> '.'
)
SELECT n.series_id, n.observation_date, n.run_id, p.previous_run_id, o.value AS previous_value, n.value AS new_value,
       CAST(n.value - o.value AS DECIMAL(38, 18)) AS revision
FROM pairs p
JOIN obs n ON n.run_id = p.run_id AND n.series_id = p.series_id
JOIN obs o ON o.run_id = p.previous_run_id AND o.series_id = p.series_id AND o.observation_date = n.observation_date
WHERE p.previous_run_id IS NOT NULL AND n.value <> o.value
