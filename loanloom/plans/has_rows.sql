SELECT count(*) > 0 AS has_rows
FROM legacy_drops
