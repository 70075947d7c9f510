-- uses: fill_days
WITH crowded AS (
    SELECT patient_id, day, count(DISTINCT code) AS drugs,
        day - (row_number() OVER (PARTITION BY patient_id ORDER BY day))::INTEGER AS run
    FROM fill_days
    GROUP BY patient_id, day
    HAVING drugs >= 5
)
SELECT patient_id, min(day) AS period_start, max(day) AS period_end, max(drugs) AS peak_drugs,
    count(*) FILTER (drugs >= 10) AS excessive_days
FROM crowded
GROUP BY patient_id, run
