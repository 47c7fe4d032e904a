SELECT
    (created_at AT TIME ZONE 'UTC')::DATE AS created_day,
    count(*) AS deliveries,
    count(*) FILTER (NOT supported) AS unsupported,
    count(*) FILTER (epoch_us(received_at) - epoch_us(created_at) > 86400000000) AS late
FROM feed_rows
GROUP BY ALL
