-- uses: violations
SELECT * FROM violations WHERE table_name IN ('observations', 'encounters')
