-- uses: acute_visits
WITH RECURSIVE ordered AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY start, id) AS place
    FROM acute_visits
), chosen AS (
    SELECT patient_id, place, start, 1 AS index_number FROM ordered WHERE place = 1
    UNION ALL
    SELECT patient_id, min(o.place), min(o.start), index_number + 1
    FROM chosen c JOIN ordered o USING (patient_id)
    WHERE o.start::DATE > c.start::DATE + 30
    GROUP BY patient_id, index_number
)
SELECT id AS encounter_id, patient_id, c.start AS index_start, index_number, (
    SELECT count(*) FROM ordered later
    WHERE later.patient_id = c.patient_id AND later.place > c.place
        AND later.start::DATE <= c.start::DATE + 30
) AS follow_ups
FROM chosen c JOIN ordered USING (patient_id, place)
