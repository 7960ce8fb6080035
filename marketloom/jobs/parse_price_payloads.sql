-- Daily bars of every valid landed JSON price answer.
WITH answers AS (
    SELECT DISTINCT run_id, symbol, fetched_at, body FROM price_payloads
),
shaped AS (
    SELECT *, from_json(body, '["JSON"]') AS elements
    FROM answers
    WHERE json_valid(body) AND json_type(body) = 'ARRAY'
),
valid AS (
    SELECT * FROM shaped
    WHERE list_bool_and(list_transform(elements, lambda e:
            json_extract_string(e, '$.date') IS NOT NULL
            AND json_extract(e, '$.open') IS NOT NULL AND json_extract(e, '$.high') IS NOT NULL
            AND json_extract(e, '$.low') IS NOT NULL AND json_extract(e, '$.close') IS NOT NULL
            AND json_extract(e, '$.adjClose') IS NOT NULL AND json_extract(e, '$.volume') IS NOT NULL)) IS NOT FALSE
      AND len(list_distinct(list_transform(elements, lambda e: substr(json_extract_string(e, '$.date'), 1, 10)))) = len(elements)
)
SELECT DISTINCT run_id, symbol, fetched_at,
    CAST(substr(json_extract_string(e, '$.date'), 1, 10) AS DATE) AS price_date,
    TRY_CAST(json_extract_string(e, '$.open') AS DECIMAL(38, 18)) AS open,
    TRY_CAST(json_extract_string(e, '$.high') AS DECIMAL(38, 18)) AS high,
    TRY_CAST(json_extract_string(e, '$.low') AS DECIMAL(38, 18)) AS low,
    TRY_CAST(json_extract_string(e, '$.close') AS DECIMAL(38, 18)) AS close,
    TRY_CAST(json_extract_string(e, '$.adjClose') AS DECIMAL(38, 18)) AS adjusted_close,
    TRY_CAST(TRY_CAST(json_extract_string(e, '$.volume') AS DECIMAL(38, 6)) AS BIGINT) AS volume
FROM (SELECT run_id, symbol, fetched_at, UNNEST(elements) AS e FROM valid)
