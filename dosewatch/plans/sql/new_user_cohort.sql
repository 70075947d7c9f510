-- uses: classified_fills
SELECT patient_id, drug_class, index_date, gender,
    floor((index_date - birthdate) / 365.25)::INTEGER AS age_years,
    (
        SELECT count(*) FROM encounters x
        WHERE x.patient_id = s.patient_id
            AND start::DATE BETWEEN index_date - 365 AND index_date - 1
    ) AS prior_encounters,
    (
        SELECT count(DISTINCT code) FROM conditions x
        WHERE x.patient_id = s.patient_id
            AND index_date BETWEEN start AND coalesce(stop, 'infinity')
    ) AS active_conditions,
    (
        SELECT count(*) FROM careplans x
        WHERE x.patient_id = s.patient_id
            AND index_date BETWEEN start AND coalesce(stop, 'infinity')
    ) AS active_careplans
FROM (
    SELECT patient_id, drug_class, min(start)::DATE AS index_date FROM classified_fills GROUP BY ALL
) s
JOIN patients ON id = patient_id
WHERE index_date - 365 >= (
    SELECT min(start)::DATE FROM encounters x WHERE x.patient_id = s.patient_id
)
