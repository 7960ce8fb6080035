-- Asset dimension seeded from an empty start: each symbol's earliest entry,
-- numbered by (added_at, symbol).
WITH first AS (
    SELECT symbol, asset_name, asset_type, added_at
    FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY added_at, asset_name NULLS LAST) AS rn
        FROM asset_catalog
        WHERE symbol IS NOT NULL
    )
    WHERE rn = 1
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY added_at, symbol) AS INTEGER) AS asset_key, symbol, asset_name, asset_type
FROM first
