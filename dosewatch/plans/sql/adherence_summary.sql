-- uses: adherence_pairs
SELECT count(*) AS pairs, count(DISTINCT patient_id) AS patients,
    count(*) FILTER (max_gap_days <= 30) AS adherent_pairs,
    count(*) FILTER (max_gap_days > 30) AS nonadherent_pairs,
    count(DISTINCT patient_id) FILTER (max_gap_days > 30) AS patients_with_lapse
FROM adherence_pairs
