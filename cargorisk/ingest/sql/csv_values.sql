-- One row per data line and distinct header name, with the trimmed value under that name.
-- uses: csv_lines
SELECT line.file_id, line.kind, line.saved_at, line.line_no, name,
       nullif(trim(line.fields[list_position(header.fields, name)], ' '), '') AS text,
       if(regexp_full_match(text, '-?[0-9]+'), text, NULL) AS integer_text,
       if(regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?'), text, NULL) AS decimal_text
FROM csv_lines AS line
JOIN (SELECT file_id, fields, unnest(list_distinct(fields)) AS name FROM csv_lines WHERE line_no = 0)
    AS header USING (file_id)
WHERE line.line_no > 0
