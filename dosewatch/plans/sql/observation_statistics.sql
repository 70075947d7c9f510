SELECT code, units, count(*) AS readings, count(DISTINCT patient_id) AS patients,
    min(value_numeric) AS min_value, max(value_numeric) AS max_value,
    avg(value_numeric) AS mean_value, stddev_samp(value_numeric) AS stddev_value,
    median(value_numeric) AS median_value
FROM observations
WHERE value_numeric IS NOT NULL
GROUP BY code, units
