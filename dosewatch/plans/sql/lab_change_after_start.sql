-- uses: classified_fills
WITH starts AS (
    SELECT patient_id, drug_class, min(start) AS start FROM classified_fills GROUP BY ALL
), changes AS (
    SELECT drug_class, code, units,
        first(value_numeric ORDER BY date DESC, id DESC) FILTER (date <= start) AS earlier,
        first(value_numeric ORDER BY date, id DESC) FILTER (date > start) AS later
    FROM starts JOIN observations USING (patient_id)
    WHERE category = 'laboratory' AND value_numeric IS NOT NULL
        AND date BETWEEN start - INTERVAL 365 DAYS AND start + INTERVAL 365 DAYS
    GROUP BY patient_id, drug_class, code, units
)
SELECT drug_class, code, units, count(*) AS patients, avg(earlier) AS mean_before,
    avg(later) AS mean_after, count(*) FILTER (later > earlier) AS increased
FROM changes
WHERE earlier IS NOT NULL AND later IS NOT NULL
GROUP BY ALL
