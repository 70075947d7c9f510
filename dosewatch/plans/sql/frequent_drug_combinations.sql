-- uses: acute_visits, exposures
WITH RECURSIVE active AS (
    SELECT DISTINCT patient_id, encounter_id, drug_class FROM exposures WHERE drug_class IS NOT NULL
), subsets AS (
    SELECT patient_id, encounter_id, [drug_class] AS classes FROM active
    UNION ALL
    SELECT patient_id, encounter_id, list_append(classes, drug_class)
    FROM subsets JOIN active USING (patient_id, encounter_id)
    WHERE drug_class > classes[-1]
)
SELECT *
FROM (
    SELECT array_to_string(classes, '+') AS combination, len(classes)::INTEGER AS class_count,
        count(DISTINCT patient_id) AS holders,
        count(DISTINCT patient_id) / (
            SELECT count(*) FROM patients WHERE id IN (SELECT patient_id FROM acute_visits)
        ) AS support
    FROM subsets
    GROUP BY classes
)
WHERE class_count >= 2 AND holders >= 2 AND support >= 1 / 200
