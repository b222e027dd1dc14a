-- uses: accepted_days
SELECT *, (epoch_us(next_fetch_at) - epoch_us(last_fetch_at)) // 3600000000 AS silent_hours
FROM (
    SELECT location_id, fetched_at AS last_fetch_at,
           lead(fetched_at) OVER (PARTITION BY location_id ORDER BY fetched_at) AS next_fetch_at
    FROM (SELECT DISTINCT location_id, fetched_at FROM accepted_days)
)
WHERE epoch_us(next_fetch_at) - epoch_us(last_fetch_at) > 48 * 3600000000
