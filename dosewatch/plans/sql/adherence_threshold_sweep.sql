-- uses: adherence_pairs
SELECT gap_limit, (SELECT count(*) FROM adherence_pairs) AS pairs,
    count(patient_id) AS nonadherent_pairs, count(DISTINCT patient_id) AS patients_with_lapse
FROM (SELECT unnest([7, 14, 30, 60, 90, 180]) AS gap_limit)
LEFT JOIN adherence_pairs ON max_gap_days > gap_limit
GROUP BY gap_limit
