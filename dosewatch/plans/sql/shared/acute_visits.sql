-- Emergency and inpatient visits.
SELECT * FROM encounters WHERE encounterclass = 'emergency' OR encounterclass = 'inpatient'
