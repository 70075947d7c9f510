-- uses: classified_fills
WITH RECURSIVE members AS (
    SELECT drug_class AS top, drug_class AS member FROM drug_classes
    UNION
    SELECT top, drug_class FROM members JOIN drug_classes ON parent_class = member
)
SELECT top AS drug_class, count(DISTINCT member) AS member_classes,
    count(id) FILTER (member = top) AS own_fills, count(id) AS total_fills,
    count(DISTINCT patient_id) AS total_patients
FROM members LEFT JOIN classified_fills f ON f.drug_class = member
GROUP BY top
