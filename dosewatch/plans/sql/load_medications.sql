-- uses: accepted_rows
SELECT serial AS id, texts['PATIENT'] AS patient_id, texts['ENCOUNTER'] AS encounter_id,
    texts['CODE'] AS code, texts['DESCRIPTION'] AS description, times['START'] AS start,
    times['STOP'] AS stop, ints['DISPENSES'] AS dispenses, texts['REASONCODE'] AS reasoncode,
    texts['REASONDESCRIPTION'] AS reasondescription
FROM accepted_rows
WHERE file_name = 'medications.csv'
