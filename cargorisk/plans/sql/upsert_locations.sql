-- uses: csv_values
WITH cells AS (
    SELECT TRY_CAST(id.integer_text AS BIGINT) AS location_id, cell.name,
           if(cell.name IN ('latitude', 'longitude'), cell.decimal_text, cell.text) AS text,
           cell.saved_at, file_id, line_no
    FROM csv_values AS cell JOIN csv_values AS id USING (file_id, line_no)
    WHERE cell.kind = 'locations' AND id.name = 'location_id'
    UNION ALL BY NAME
    SELECT location_id, unnest(['city', 'state', 'latitude', 'longitude', 'timezone']) AS name,
           unnest([city, state, latitude::VARCHAR, longitude::VARCHAR, timezone]) AS text
    FROM locations
), latest AS (
    SELECT DISTINCT ON (location_id, name) location_id, name, text,
           TRY_CAST(TRY_CAST(text AS DECIMAL(38,5)) AS DECIMAL(8,5)) AS degrees
    FROM cells WHERE location_id IS NOT NULL
    ORDER BY saved_at DESC NULLS LAST, file_id DESC, line_no DESC
)
SELECT location_id,
       max(text) FILTER (name = 'city') AS city,
       max(text) FILTER (name = 'state') AS state,
       max(degrees) FILTER (name = 'latitude') AS latitude,
       max(degrees) FILTER (name = 'longitude') AS longitude,
       max(text) FILTER (name = 'timezone') AS timezone,
       location_id NOT IN (SELECT location_id FROM locations) AS is_new
FROM latest
GROUP BY location_id
