-- uses: adherence_pairs, product_classes
SELECT patient_id, code, medication, drug_class, max_gap_days,
    coalesce(c.allowed_gap_days, 30) AS allowed_gap_days,
    if(max_gap_days <= coalesce(c.allowed_gap_days, 30), 'adherent', 'non-adherent')
        AS adherence_status
FROM adherence_pairs
LEFT JOIN product_classes ON description = medication
LEFT JOIN drug_classes c USING (drug_class)
