-- uses: fill_days
SELECT drug_class, date_trunc('month', day)::DATE AS month,
    count(DISTINCT patient_id) AS active_patients,
    count(DISTINCT patient_id) FILTER (day = first_day) AS new_patients
FROM (SELECT *, min(day) OVER (PARTITION BY patient_id, drug_class) AS first_day FROM fill_days)
WHERE drug_class IS NOT NULL
GROUP BY drug_class, month
