SELECT file_id, file.city, file.state, min(location_id) AS location_id, count(location_id) AS matches
FROM csv_files AS file
LEFT JOIN locations AS place ON place.city = file.city AND place.state = file.state
WHERE kind = 'forecast'
GROUP BY ALL
