SELECT sum(funded)::DECIMAL(28, 2) AS total, total::VARCHAR AS total_text, count(*) - count(funded) AS unparsed_count
FROM legacy_feed
WHERE address_state = 'IL'
