-- uses: adherence_pairs
SELECT
    (row_number() OVER (ORDER BY max_gap_days DESC, patient_id, medication, total_fills))::INTEGER
        AS position,
    patient_id, medication, total_fills, max_gap_days
FROM adherence_pairs
QUALIFY position <= 10
