-- uses: fill_days, acute_visits
WITH observed AS (
    SELECT patient_id, min(start)::DATE AS entered, least(deathdate, DATE '2024-12-31') AS ended
    FROM encounters JOIN patients p ON p.id = patient_id
    GROUP BY ALL
), covered AS (
    SELECT DISTINCT patient_id, drug_class, day FROM fill_days WHERE drug_class IS NOT NULL
), on_drug AS (
    SELECT * FROM covered
    QUALIFY lag(day) OVER (PARTITION BY patient_id, drug_class ORDER BY day) = day - 1
), strata AS (
    SELECT drug_class, ended - entered + 1 AS days, count(DISTINCT day) AS exposed,
        count(v.id) AS hits, (
            SELECT count(*) FROM acute_visits x
            WHERE x.patient_id = d.patient_id AND x.start::DATE <= ended
        ) AS visits
    FROM on_drug d
    JOIN observed USING (patient_id)
    LEFT JOIN acute_visits v ON v.patient_id = d.patient_id AND v.start::DATE = day
    WHERE day BETWEEN entered AND ended
    GROUP BY d.patient_id, drug_class, entered, ended
)
SELECT drug_class, count(*) AS patients, sum(exposed)::BIGINT AS days_on,
    sum(hits)::BIGINT AS visits_on, sum(days - exposed)::BIGINT AS days_off,
    sum(visits - hits)::BIGINT AS visits_off,
    sum(hits * (days - exposed) / days) / nullif(sum((visits - hits) * exposed / days), 0)
        AS rate_ratio
FROM strata
GROUP BY drug_class
