-- uses: fill_days
WITH exposed AS (
    SELECT DISTINCT patient_id, rule_id, day
    FROM fill_days a
    JOIN fill_days b USING (patient_id, day)
    JOIN interaction_rules ON a.drug_class = class_a AND b.drug_class = class_b
    WHERE a.code <> b.code
)
SELECT patient_id, rule_id, count(*) AS exposed_days, min(day) AS first_day, max(day) AS last_day,
    count(*) FILTER (day_before IS DISTINCT FROM day - 1) AS periods
FROM (
    SELECT *, lag(day) OVER (PARTITION BY patient_id, rule_id ORDER BY day) AS day_before
    FROM exposed
)
GROUP BY patient_id, rule_id
