SELECT time_bucket(INTERVAL 10 SECONDS, arrived_at) AS batch_start, count(*) AS record_count
FROM legacy_drops
GROUP BY batch_start
