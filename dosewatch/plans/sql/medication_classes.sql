-- uses: product_classes
SELECT * FROM medications LEFT JOIN product_classes USING (description)
