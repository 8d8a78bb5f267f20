SELECT * EXCLUDE (typed)
         REPLACE (replace(to_json(typed.products_of_one_copy), '"', '\"') AS products)
FROM export_rows
