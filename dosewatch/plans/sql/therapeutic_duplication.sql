-- uses: fill_days
WITH doubled AS (
    SELECT patient_id, drug_class, day, count(DISTINCT code) AS products,
        day - (row_number() OVER (PARTITION BY patient_id, drug_class ORDER BY day))::INTEGER AS run
    FROM fill_days
    WHERE drug_class IS NOT NULL
    GROUP BY patient_id, drug_class, day
    HAVING products > 1
)
SELECT patient_id, drug_class, min(day) AS period_start, max(day) AS period_end,
    max(products) AS peak_products
FROM doubled
GROUP BY patient_id, drug_class, run
HAVING count(*) >= 14
