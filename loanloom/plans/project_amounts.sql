SELECT funded AS amount
FROM legacy_feed
