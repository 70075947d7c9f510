-- uses: accepted_rows
SELECT texts['Id'] AS id, texts['PATIENT'] AS patient_id, texts['ENCOUNTER'] AS encounter_id,
    dates['START'] AS start, dates['STOP'] AS stop, texts['DESCRIPTION'] AS description,
    texts['REASONDESCRIPTION'] AS reasondescription
FROM accepted_rows
WHERE file_name = 'careplans.csv'
