SELECT
    as_of_date,
    count(*) FILTER (delay <= 3) AS on_time_count,
    coalesce(sum(funded) FILTER (delay <= 3), 0)::DECIMAL(28, 2) AS on_time_total,
    count(*) FILTER (delay > 3) AS late_count,
    coalesce(sum(funded) FILTER (delay > 3), 0)::DECIMAL(28, 2) AS late_total,
    max(delay)::INTEGER AS max_delay_days
FROM (SELECT *, arrived_at::DATE - as_of_date AS delay FROM csv_drops WHERE as_of_date IS NOT NULL)
GROUP BY as_of_date
