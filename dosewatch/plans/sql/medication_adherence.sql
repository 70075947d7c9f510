-- uses: adherence_pairs
SELECT patient_id, gender, medication, total_fills, max_gap_days, adherence_status
FROM adherence_pairs JOIN patients ON id = patient_id
