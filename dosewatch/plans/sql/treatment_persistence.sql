-- uses: fill_days
WITH days AS (
    SELECT *, lead(day) OVER (PARTITION BY patient_id, drug_class ORDER BY day) AS next_day
    FROM (SELECT DISTINCT patient_id, drug_class, day FROM fill_days WHERE drug_class IS NOT NULL)
), episodes AS (
    SELECT drug_class, min(day) FILTER (next_day IS NULL OR next_day > day + 30) AS ended,
        (ended - min(day) + 1)::INTEGER AS duration_days
    FROM days
    GROUP BY patient_id, drug_class
), steps AS (
    SELECT drug_class, duration_days, (
        SELECT count(*) FROM episodes other
        WHERE other.drug_class = e.drug_class AND other.duration_days >= e.duration_days
    ) AS at_risk, count(*) AS stops
    FROM episodes e
    WHERE ended < DATE '2024-12-01'
    GROUP BY drug_class, duration_days
)
SELECT *,
    product(1 - stops / at_risk) OVER (PARTITION BY drug_class ORDER BY duration_days) AS survival
FROM steps
