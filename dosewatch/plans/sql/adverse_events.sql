-- uses: exposures, stream_adverse_events
SELECT patient_id, gender, encounter_id, encounterclass, encounter_start, code AS medication_code,
    description AS medication_description, concurrent_medication_count, severity
FROM exposures NATURAL JOIN stream_adverse_events JOIN patients ON id = patient_id
