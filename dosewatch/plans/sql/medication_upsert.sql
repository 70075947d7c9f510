-- uses: counting_changes
SELECT *, NULL::BIGINT AS last_change_id
FROM medications
WHERE id NOT IN (SELECT medication_id FROM counting_changes)
UNION ALL
SELECT medication_id, patient_id, encounter_id, code, description, start, stop, dispenses,
    reasoncode, reasondescription, change_id
FROM counting_changes c
WHERE op = 'upsert' AND NOT EXISTS (
    SELECT 1 FROM counting_changes later
    WHERE later.medication_id = c.medication_id
        AND (later.changed_at, later.change_id) > (c.changed_at, c.change_id)
)
