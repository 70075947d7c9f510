-- uses: exposures
SELECT encounter_id, patient_id, encounterclass, encounter_start,
    count(*) AS concurrent_medication_count,
    ['low', 'polypharmacy', 'excessive polypharmacy'][least(count(*) // 5, 2) + 1] AS severity
FROM exposures
GROUP BY encounter_id, patient_id, encounterclass, encounter_start
