WITH events(table_name, record_id, patient_id, encounter_id) AS (
    SELECT 'careplans', id, patient_id, encounter_id FROM careplans
    UNION ALL SELECT 'conditions', id::VARCHAR, patient_id, encounter_id FROM conditions
    UNION ALL SELECT 'medications', id::VARCHAR, patient_id, encounter_id FROM medications
    UNION ALL SELECT 'observations', id::VARCHAR, patient_id, encounter_id FROM observations
    UNION ALL SELECT 'allergies', id::VARCHAR, patient_id, encounter_id FROM allergies
)
SELECT events.*, v.patient_id AS encounter_patient_id
FROM events JOIN encounters v ON v.id = encounter_id AND v.patient_id <> events.patient_id
