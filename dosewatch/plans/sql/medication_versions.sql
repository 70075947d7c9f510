-- uses: counting_changes
WITH steps AS (
    SELECT * RENAME (id AS medication_id), 'stored' AS op FROM medications
    UNION ALL BY NAME
    SELECT * FROM counting_changes
)
SELECT medication_id, (count(*) FILTER (op <> 'delete') OVER history)::INTEGER AS version,
    change_id, changed_at AS valid_from, lead(changed_at) OVER history AS valid_to,
    patient_id, encounter_id, code, description, start, stop, dispenses, reasoncode,
    reasondescription
FROM steps
WINDOW history AS (PARTITION BY medication_id ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY op <> 'delete'
