-- uses: adherence_pairs
SELECT (row_number() OVER (ORDER BY nonadherent_patients DESC, medication))::INTEGER AS position, *
FROM (
    SELECT medication, count(DISTINCT patient_id) AS nonadherent_patients
    FROM adherence_pairs
    WHERE max_gap_days > 30
    GROUP BY medication
)
QUALIFY position <= 3
