-- The fields of every non-empty line of the CSV files. The header is line 0.
WITH files AS (
    SELECT file_id, kind, saved_at,
           list_filter(string_split(replace(regexp_replace(content, '^\x{FEFF}', ''), e'\r\n', e'\n'), e'\n'),
                       lambda line: line <> '') AS lines
    FROM csv_files
), numbered AS (
    SELECT file_id, kind, saved_at, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line
    FROM files
)
SELECT file_id, kind, saved_at, line_no,
       list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
FROM numbered
