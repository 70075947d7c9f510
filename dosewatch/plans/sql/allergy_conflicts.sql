SELECT a.id AS allergy_id, f.id AS medication_id, patient_id, trim(a.description, ' ') AS allergen,
    f.description AS medication, f.start AS medication_start,
    ['MILD', 'MODERATE', 'SEVERE'][greatest(
        list_position(['MILD', 'MODERATE', 'SEVERE'], severity1),
        list_position(['MILD', 'MODERATE', 'SEVERE'], severity2)
    )] AS worst_severity
FROM allergies a JOIN medications f USING (patient_id)
WHERE category = 'medication' AND allergen <> ''
    AND contains(lower(f.description), lower(allergen))
    AND f.start::DATE BETWEEN a.start AND coalesce(a.stop, 'infinity')
