"""DuckDB reference query for the default specification and tag searches."""

SPECIFICATION_MATCHES = """
WITH described AS (
    SELECT product_id, product_category_name, TRY_CAST(specifications AS JSON) AS specs
    FROM products LEFT JOIN categories USING (product_category_name)
)
SELECT 'warranty' AS search_name, product_id, product_category_name FROM described
WHERE json_type(specs, '$.warranty_months') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND TRY_CAST(json_extract(specs, '$.warranty_months') AS DOUBLE) = 12
UNION ALL
SELECT 'colors', product_id, product_category_name FROM described
WHERE list_has_all(json_extract_string(specs, '$.colors[*]'), ['verde', 'ocre'])
UNION ALL
SELECT 'fragile', product_id, product_category_name FROM described
WHERE CAST(json_extract(specs, '$.box.fragile') AS TEXT) = 'true'
UNION ALL
SELECT 'tag', product_id, product_category_name FROM described WHERE product_category_name = 'celular'
"""
