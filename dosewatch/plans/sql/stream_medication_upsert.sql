-- uses: medication_upsert
SELECT * FROM medication_upsert
