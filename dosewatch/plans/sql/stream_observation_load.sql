-- uses: export_rows, export_field_faults
SELECT delivery_id, line_no, texts['PATIENT'] AS patient_id, texts['ENCOUNTER'] AS encounter_id,
    times['DATE'] AS date, texts['CATEGORY'] AS category, texts['CODE'] AS code,
    texts['DESCRIPTION'] AS description,
    if(texts['TYPE'] = 'numeric', numbers['VALUE'], NULL) AS value_numeric,
    if(texts['TYPE'] = 'numeric', NULL, texts['VALUE']) AS value_text, texts['UNITS'] AS units
FROM export_rows r
WHERE file_name = 'observations.csv' AND NOT EXISTS (
    SELECT 1 FROM export_field_faults f
    WHERE f.delivery_id = r.delivery_id AND f.file_name = r.file_name
        AND f.line_no IN (1, r.line_no)
)
