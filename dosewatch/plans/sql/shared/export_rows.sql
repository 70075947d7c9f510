-- Each record with maps from header name to its value as each type.
-- uses: export_values
SELECT delivery_id, file_name, line_no,
    map_from_entries(list((column_name, as_text))) AS texts,
    map_from_entries(list((column_name, as_date))) AS dates,
    map_from_entries(list((column_name, as_timestamp))) AS times,
    map_from_entries(list((column_name, as_number))) AS numbers,
    map_from_entries(list((column_name, as_int))) AS ints,
    map_from_entries(list((column_name, as_money))) AS amounts
FROM export_values
GROUP BY ALL
