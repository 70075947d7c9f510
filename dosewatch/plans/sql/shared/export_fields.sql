-- Every field of every export line, unquoted, with its position.
SELECT delivery_id, file_name, line_no, position,
    if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) AS field
FROM (
    SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS position
    FROM (
        SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
        FROM export_lines
    )
)
