-- The first five flat-priced sales.
SELECT (row_number() OVER (ORDER BY sale_id))::INTEGER AS seq_no, sale_id, carrier, ltv
FROM sales_ltv_flat
QUALIFY seq_no <= 5
