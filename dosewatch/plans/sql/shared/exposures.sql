-- Each known patient's acute visits with the fills active at their start and prescribed elsewhere.
-- uses: acute_visits, product_classes
SELECT v.id AS encounter_id, patient_id, v.encounterclass, v.start AS encounter_start,
    v.reasondescription AS reason, f.code, f.description, f.drug_class
FROM acute_visits v
JOIN (SELECT * FROM medications LEFT JOIN product_classes USING (description)) f USING (patient_id)
WHERE v.start BETWEEN f.start AND coalesce(f.stop, 'infinity')
    AND v.id <> f.encounter_id
    AND patient_id IN (SELECT id FROM patients)
