-- uses: interactions_from_rules
SELECT * EXCLUDE (drug_class_a, drug_class_b) FROM interactions_from_rules
