SELECT
    unnest(['records', 'csv_extract', 'parquet_extract']) AS measured_on,
    count(*) AS record_count,
    sum(funded)::DECIMAL(28, 2) AS total,
    count(*) - count(funded) AS unparsed_count
FROM csv_feed
WHERE address_state = 'IL'
