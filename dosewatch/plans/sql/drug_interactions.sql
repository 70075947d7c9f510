-- The built-in keywords and interacting classes, in order of precedence.
WITH classes(priority, drug_class, pattern) AS (VALUES
    (1, 'anticoagulant', 'warfarin'),
    (2, 'antiplatelet', 'clopidogrel'),
    (3, 'NSAID', 'ibuprofen|naproxen|aspirin'),
    (4, 'ACE_inhibitor', 'lisinopril|enalapril|ramipril'),
    (5, 'benzodiazepine', 'diazepam|lorazepam|clonazepam'),
    (6, 'opioid', 'hydrocodone|oxycodone|tramadol'),
    (7, 'calcium_channel_blocker', 'verapamil'),
    (8, 'statin', 'simvastatin|atorvastatin')
), risks(pair, interaction_risk) AS (VALUES
    (['anticoagulant', 'NSAID'], 'Increased bleeding risk'),
    (['antiplatelet', 'NSAID'], 'Increased bleeding risk'),
    (['ACE_inhibitor', 'NSAID'], 'Reduced antihypertensive/renal effect'),
    (['benzodiazepine', 'opioid'], 'Increased respiratory depression risk'),
    (['calcium_channel_blocker', 'statin'], 'Increased myopathy/rhabdomyolysis risk')
), fills AS (
    SELECT id, patient_id, description, start, coalesce(stop, 'infinity') AS stop,
        arg_min(drug_class, priority) AS drug_class
    FROM medications JOIN classes ON regexp_matches(lower(description), pattern)
    GROUP BY ALL
)
SELECT patient_id, gender, a.description AS medication_a, a.drug_class AS drug_class_a,
    b.description AS medication_b, b.drug_class AS drug_class_b, interaction_risk
FROM (SELECT id AS patient_id, gender FROM patients)
JOIN fills a USING (patient_id)
JOIN fills b USING (patient_id)
JOIN risks ON list_sort(pair) = list_sort([a.drug_class, b.drug_class])
WHERE a.id < b.id AND a.start <= b.stop AND b.start <= a.stop
