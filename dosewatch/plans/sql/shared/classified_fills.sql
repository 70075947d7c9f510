-- The medications that have a class.
-- uses: product_classes
SELECT * FROM medications JOIN product_classes USING (description)
