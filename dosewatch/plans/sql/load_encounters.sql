-- uses: accepted_rows
SELECT texts['Id'] AS id, texts['PATIENT'] AS patient_id, times['START'] AS start,
    times['STOP'] AS stop, texts['ENCOUNTERCLASS'] AS encounterclass,
    texts['DESCRIPTION'] AS description, texts['REASONDESCRIPTION'] AS reasondescription
FROM accepted_rows
WHERE file_name = 'encounters.csv'
