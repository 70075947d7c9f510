WITH periods AS (
    SELECT 'conditions', id::VARCHAR, start::VARCHAR, stop::VARCHAR, stop < start FROM conditions
    UNION ALL
    SELECT 'medications', id::VARCHAR, start::VARCHAR, stop::VARCHAR, stop < start FROM medications
    UNION ALL
    SELECT 'careplans', id, start::VARCHAR, stop::VARCHAR, stop < start FROM careplans
    UNION ALL
    SELECT 'encounters', id, start::VARCHAR, stop::VARCHAR, stop < start FROM encounters
)
SELECT 'stop_before_start' AS check_name, table_name, record_id,
    format('Stop ({}) is before start ({})', stop, start) AS issue_description
FROM periods AS p(table_name, record_id, start, stop, inverted)
WHERE inverted
UNION ALL
SELECT 'deathdate_before_birthdate', 'patients', id,
    format('Deathdate ({}) is before birthdate ({})', deathdate, birthdate)
FROM patients
WHERE deathdate < birthdate
UNION ALL
SELECT 'encounter_after_death', 'encounters', id,
    format('Encounter start ({}) is after patient deathdate ({})', start::DATE, deathdate)
FROM encounters JOIN (SELECT id AS patient_id, deathdate FROM patients) USING (patient_id)
WHERE start >= deathdate + 1
