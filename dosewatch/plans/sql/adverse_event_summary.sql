-- uses: adverse_events
SELECT count(DISTINCT encounter_id) AS flagged_encounters,
    count(DISTINCT encounter_id) FILTER (encounterclass = 'emergency') AS emergency_encounters,
    count(DISTINCT encounter_id) FILTER (encounterclass = 'inpatient') AS inpatient_encounters,
    count(*) AS exposure_rows, max(concurrent_medication_count) AS max_concurrent_medications
FROM adverse_events
