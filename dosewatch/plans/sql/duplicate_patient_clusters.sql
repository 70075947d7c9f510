WITH RECURSIVE links AS (
    SELECT a.id AS source, b.id AS target
    FROM patients a JOIN patients b USING (gender, birthdate, zip)
    WHERE zip <> '00000'
    UNION
    SELECT a.id, b.id FROM patients a JOIN patients b USING (gender, lat, lon)
), reached AS (
    SELECT id AS patient_id, id AS other FROM patients
    UNION
    SELECT patient_id, target FROM reached JOIN links ON source = other
)
SELECT patient_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
