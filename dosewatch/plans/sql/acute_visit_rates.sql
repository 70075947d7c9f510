-- uses: fill_days, acute_visits
SELECT drug_class, count(DISTINCT d.patient_id) AS patients,
    count(DISTINCT (d.patient_id, day)) AS exposed_days, count(DISTINCT v.id) AS acute_visits,
    365250 * count(DISTINCT v.id) / exposed_days AS rate
FROM fill_days d
LEFT JOIN acute_visits v
    ON v.patient_id = d.patient_id AND v.start::DATE = day AND v.id <> d.encounter_id
WHERE drug_class IS NOT NULL
GROUP BY drug_class
