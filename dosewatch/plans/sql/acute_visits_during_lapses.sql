-- uses: fill_history, acute_visits
SELECT medication_id, f.patient_id, code, previous_stop AS lapse_start, f.start AS lapse_end,
    gap_days, count(v.id) AS acute_visits, min(v.start) AS first_visit_start
FROM fill_history f
LEFT JOIN acute_visits v
    ON v.patient_id = f.patient_id AND previous_stop < v.start AND v.start < f.start
WHERE gap_days > 30
GROUP BY ALL
