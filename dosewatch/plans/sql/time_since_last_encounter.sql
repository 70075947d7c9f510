WITH people AS (
    SELECT id AS patient_id, least(deathdate, DATE '2024-12-31') AS reference_date FROM patients
)
SELECT patient_id, reference_date,
    first(id ORDER BY start DESC, id DESC) FILTER (start::DATE <= reference_date)
        AS last_encounter_id,
    (min(reference_date - start::DATE) FILTER (start::DATE <= reference_date))::INTEGER
        AS days_since,
    count(*) FILTER (start::DATE > reference_date) AS later_encounters
FROM people LEFT JOIN encounters USING (patient_id)
GROUP BY ALL
