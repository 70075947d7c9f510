-- One row per fill and day that it covers, with the fill's class if it has one.
-- uses: product_classes
SELECT id, patient_id, encounter_id, code, drug_class, first_day + step::INTEGER AS day
FROM (
    SELECT *, start::DATE AS first_day,
        unnest(range(least(stop::DATE, DATE '2024-12-31') - start::DATE + 1)) AS step
    FROM medications LEFT JOIN product_classes USING (description)
    WHERE stop IS NULL OR start <= stop
)
