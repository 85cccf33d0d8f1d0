SELECT count(*) AS record_count
FROM legacy_feed
