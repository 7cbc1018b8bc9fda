SELECT
  invoiceno, full_date, year, quarter, month_name, product_id, title, category, brand,
  customer_id, firstname, lastname, city, company_name,
  dim_customer.country AS customer_country, fact_sales.country AS delivery_country,
  quantity, unit_price, line_amount, is_return
FROM fact_sales
JOIN dim_date USING (date_id)
JOIN dim_product USING (product_id)
JOIN dim_customer USING (customer_id)
