-- One row per record and header name; the text is null for an absent field or a null marker.
-- uses: export_records, export_headers, export_fields
SELECT delivery_id, file_name, line_no, column_name,
    if(field IN (
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
        '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ), NULL, field) AS raw
FROM export_records
JOIN export_headers USING (delivery_id, file_name)
LEFT JOIN export_fields USING (delivery_id, file_name, line_no, position)
