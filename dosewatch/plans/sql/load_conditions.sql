-- uses: accepted_rows
SELECT serial AS id, texts['PATIENT'] AS patient_id, texts['ENCOUNTER'] AS encounter_id,
    dates['START'] AS start, dates['STOP'] AS stop, texts['CODE'] AS code,
    texts['DESCRIPTION'] AS description
FROM accepted_rows
WHERE file_name = 'conditions.csv'
