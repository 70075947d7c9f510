-- What all eleven rules find.
-- uses: missing_units_on_measurement, consistency_violations, plausibility_violations
SELECT * FROM missing_units_on_measurement
UNION ALL SELECT * FROM consistency_violations
UNION ALL SELECT * FROM plausibility_violations
