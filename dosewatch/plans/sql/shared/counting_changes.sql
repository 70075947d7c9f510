-- The corrections that count, each once.
SELECT DISTINCT * FROM medication_changes
WHERE op = 'delete' OR (
    op = 'upsert' AND patient_id IS NOT NULL AND encounter_id IS NOT NULL
    AND code IS NOT NULL AND description IS NOT NULL AND start IS NOT NULL
)
