-- uses: read_forecast_csv
WITH headers AS (
    SELECT file.file_id, coalesce(fields, []) AS header,
           ['forecast_date', 'weather_code_id', 'temp_max_f', 'temp_min_f', 'humidity_avg_pct',
            'precipitation_prob_pct'] AS expected
    FROM csv_files AS file LEFT JOIN csv_lines AS line ON line.file_id = file.file_id AND line_no = 0
    WHERE file.kind = 'forecast'
), compared AS (
    SELECT file_id,
           list_sort([name FOR name IN expected IF NOT list_contains(header, name)]) AS missing_columns,
           list_sort(list_distinct([name FOR name IN header IF NOT list_contains(expected, name)])) AS extra_columns
    FROM headers
), counted AS (
    SELECT file_id, missing_columns, extra_columns, count(line_no) AS data_lines,
           (6 - len(missing_columns)) * count(line_no) - count(forecast_date) - count(weather_code_id)
               - count(temp_max_f) - count(temp_min_f) - count(humidity_avg_pct)
               - count(precipitation_prob_pct) AS null_values,
           count(forecast_date) - count(DISTINCT forecast_date) AS duplicate_dates,
           count(*) FILTER (temp_max_f NOT BETWEEN -30 AND 130 OR temp_min_f NOT BETWEEN -30 AND 130)
               AS temp_warnings,
           count(*) FILTER (humidity_avg_pct NOT BETWEEN 0 AND 100) AS humidity_warnings
    FROM compared LEFT JOIN read_forecast_csv USING (file_id)
    GROUP BY file_id, missing_columns, extra_columns
)
SELECT *, data_lines <> 7 AS horizon_warning,
       missing_columns = [] AND null_values = 0 AND duplicate_dates = 0 AS passed
FROM counted
