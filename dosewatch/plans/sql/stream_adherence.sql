-- uses: adherence_pairs
SELECT * FROM adherence_pairs
