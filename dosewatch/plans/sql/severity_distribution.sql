-- uses: adverse_events
SELECT severity, count(DISTINCT encounter_id) AS encounters FROM adverse_events GROUP BY severity
