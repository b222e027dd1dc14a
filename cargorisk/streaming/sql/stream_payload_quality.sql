-- uses: payload_gate
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS hour_start,
       coalesce(fault, 'accepted') AS outcome, count(*) AS payloads,
       count(*) FILTER (epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000) AS late_payloads,
       count(*) FILTER (temp_warnings + humidity_warnings > 0 OR horizon_warning) AS warned_payloads
FROM payload_gate JOIN payload_shapes USING (payload_id)
GROUP BY ALL
