-- uses: classified_fills
SELECT rule_id, a.id AS medication_id_a, b.id AS medication_id_b, patient_id,
    a.drug_class AS drug_class_a, b.drug_class AS drug_class_b, interaction_risk
FROM classified_fills a
JOIN classified_fills b USING (patient_id)
JOIN interaction_rules ON list_sort([class_a, class_b]) = list_sort([a.drug_class, b.drug_class])
WHERE a.id < b.id
    AND a.start <= coalesce(b.stop, 'infinity') AND b.start <= coalesce(a.stop, 'infinity')
