SELECT *, table_name IN ('dim_product', 'dim_customer', 'fact_sales') AS rebuilt
FROM lake_summary
