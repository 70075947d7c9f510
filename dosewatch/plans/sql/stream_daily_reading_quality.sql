SELECT date::DATE AS day, count(*) AS readings,
    count(*) - count(DISTINCT (patient_id, encounter_id, code, date)) AS duplicate_readings,
    count(*) FILTER (measured) AS measurements,
    count(*) FILTER (measured AND units IS NULL) AS missing_units,
    if(measurements = 0, 0, 100 * missing_units / measurements) AS missing_rate
FROM (SELECT *, category IN ('laboratory', 'vital-signs') AS measured FROM observations)
GROUP BY day
