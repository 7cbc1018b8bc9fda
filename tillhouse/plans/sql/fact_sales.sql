SELECT DISTINCT * FROM fact_sales_lossless
