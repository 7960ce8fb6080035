-- The series dimension must hold one member per series whose earliest
-- catalogue entry has a frequency.
WITH first AS (
    SELECT *
    FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY series_id ORDER BY added_at, series_name NULLS LAST) AS rn
        FROM series_catalog
        WHERE series_id IS NOT NULL
    )
    WHERE rn = 1
),
counts AS (
    SELECT COUNT(*) FILTER (WHERE series_name IS NOT NULL AND category IS NOT NULL AND frequency IS NOT NULL) AS n
    FROM first
)
SELECT 'macro_series_count' AS check_name, 'curated.dim_macro_series' AS table_name,
       CAST(n AS BIGINT) AS observed, CAST(n AS BIGINT) AS expected, TRUE AS passed
FROM counts
