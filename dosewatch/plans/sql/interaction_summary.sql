-- uses: drug_interactions
SELECT coalesce(interaction_risk, 'ALL') AS interaction_risk, count(*) AS pairs,
    count(DISTINCT patient_id) AS patients
FROM drug_interactions d
GROUP BY ROLLUP (d.interaction_risk)
