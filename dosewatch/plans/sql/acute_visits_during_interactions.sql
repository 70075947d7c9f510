-- uses: exposures
SELECT encounter_id, rule_id, patient_id, encounter_start, interaction_risk,
    count(DISTINCT list_sort([a.code, b.code])) AS code_pairs
FROM exposures a
JOIN exposures b USING (encounter_id, patient_id, encounter_start)
JOIN interaction_rules ON a.drug_class = class_a AND b.drug_class = class_b
WHERE a.code <> b.code
GROUP BY ALL
