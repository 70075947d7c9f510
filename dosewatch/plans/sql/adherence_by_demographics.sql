-- uses: adherence_pairs
SELECT gender, race, birth_decade, count(*) AS pairs, count(DISTINCT patient_id) AS patients,
    count(*) FILTER (max_gap_days > 30) AS nonadherent_pairs,
    nonadherent_pairs / pairs AS nonadherent_share
FROM adherence_pairs
JOIN (SELECT *, (year(birthdate) // 10 * 10)::INTEGER AS birth_decade FROM patients)
    ON id = patient_id
GROUP BY CUBE (gender, race, birth_decade)
HAVING count(*) > 0
