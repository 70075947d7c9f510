-- The non-empty lines after a header.
SELECT delivery_id, file_name, line_no FROM export_lines WHERE line_no > 1 AND line_text <> ''
