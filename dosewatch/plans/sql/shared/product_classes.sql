-- The class of each description that contains a keyword.
SELECT description, arg_min(drug_class, priority) AS drug_class
FROM (SELECT DISTINCT description FROM medications)
JOIN drug_keywords ON contains(lower(description), lower(keyword))
GROUP BY description
