-- uses: adherence_pairs, adverse_events, drug_interactions
SELECT id AS patient_id, gender,
    (SELECT count(*) FROM adherence_pairs x WHERE x.patient_id = p.id AND x.max_gap_days > 30)
        AS nonadherent_pairs,
    (SELECT max(x.max_gap_days) FROM adherence_pairs x WHERE x.patient_id = p.id) AS max_gap_days,
    (SELECT count(DISTINCT encounter_id) FROM adverse_events x WHERE x.patient_id = p.id)
        AS flagged_encounters,
    (
        SELECT coalesce(max(concurrent_medication_count), 0)
        FROM adverse_events x WHERE x.patient_id = p.id
    ) AS max_concurrent_medications,
    (SELECT count(*) FROM drug_interactions x WHERE x.patient_id = p.id) AS interaction_pairs,
    (SELECT count(DISTINCT interaction_risk) FROM drug_interactions x WHERE x.patient_id = p.id)
        AS interaction_risks,
    (
        SELECT count(DISTINCT code) FROM allergies x
        WHERE x.patient_id = p.id AND category = 'medication' AND stop IS NULL
    ) AS drug_allergies
FROM patients p
