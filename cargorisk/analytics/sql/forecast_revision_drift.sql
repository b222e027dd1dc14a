-- uses: accepted_days
WITH final AS (
    SELECT DISTINCT ON (location_id, forecast_date) * FROM accepted_days
    ORDER BY fetched_at DESC, payload_id DESC
)
SELECT location_id, early.lead_days, count(*) AS comparisons,
       avg(early.temp_max_f - final.temp_max_f) AS temp_bias,
       avg(abs(early.temp_max_f - final.temp_max_f)) AS temp_mae,
       avg(abs(early.humidity_avg_pct - final.humidity_avg_pct)) AS humidity_mae
FROM accepted_days AS early JOIN final USING (location_id, forecast_date)
WHERE early.payload_id <> final.payload_id
GROUP BY ALL
