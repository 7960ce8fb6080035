-- Macro-series dimension seeded from an empty start: earliest entry per
-- series; entries missing a required attribute are left out.
WITH first AS (
    SELECT *
    FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY series_id ORDER BY added_at, series_name NULLS LAST) AS rn
        FROM series_catalog
        WHERE series_id IS NOT NULL
    )
    WHERE rn = 1
      AND series_name IS NOT NULL AND category IS NOT NULL AND frequency IS NOT NULL
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY added_at, series_id) AS INTEGER) AS macro_series_key,
       series_id, series_name, category, frequency
FROM first
