-- uses: accepted_rows
SELECT serial AS id, texts['PATIENT'] AS patient_id, texts['ENCOUNTER'] AS encounter_id,
    dates['START'] AS start, dates['STOP'] AS stop, texts['CODE'] AS code,
    texts['DESCRIPTION'] AS description, texts['TYPE'] AS type, texts['CATEGORY'] AS category,
    texts['REACTION1'] AS reaction1, texts['DESCRIPTION1'] AS description1,
    texts['SEVERITY1'] AS severity1, texts['REACTION2'] AS reaction2,
    texts['DESCRIPTION2'] AS description2, texts['SEVERITY2'] AS severity2
FROM accepted_rows
WHERE file_name = 'allergies.csv'
