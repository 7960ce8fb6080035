-- Observations of every valid landed macro answer, '.' markers dropped.
WITH answers AS (
    SELECT DISTINCT run_id, series_id, fetched_at, body FROM macro_payloads
),
checked AS (
    SELECT *,
        CASE WHEN json_valid(body) THEN json_extract(body, '$.observations') END AS obs
    FROM answers
),
shaped AS (
    SELECT *, from_json(obs, '["JSON"]') AS elements
    FROM checked
    WHERE obs IS NOT NULL AND json_type(obs) = 'ARRAY'
),
valid AS (
    SELECT * FROM shaped
    WHERE list_bool_and(list_transform(elements, lambda e: json_extract_string(e, '$.date') IS NOT NULL AND json_extract(e, '$.value') IS NOT NULL)) IS NOT FALSE
      AND list_bool_and(list_transform(elements, lambda e:
            coalesce(json_extract_string(e, '$.value') = '.', FALSE)
            OR coalesce(regexp_full_match(json_extract_string(e, '$.value'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), FALSE))) IS NOT FALSE
      AND len(list_distinct(list_transform(elements, lambda e: substr(json_extract_string(e, '$.date'), 1, 10)))) = len(elements)
)
SELECT run_id, series_id, fetched_at, observation_date, value
FROM (
    SELECT DISTINCT run_id, series_id, fetched_at,
        CAST(substr(json_extract_string(e, '$.date'), 1, 10) AS DATE) AS observation_date,
        CAST(json_extract_string(e, '$.value') AS DECIMAL(38, 18)) AS value,
        json_extract_string(e, '$.value') AS raw
    FROM (SELECT run_id, series_id, fetched_at, UNNEST(elements) AS e FROM valid)
)
WHERE raw <> '.'
