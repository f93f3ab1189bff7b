-- Sales and their value per carrier and month of submission.
SELECT
    carrier,
    date_trunc('month', submitted_date)::DATE AS submitted_month,
    count(*) AS n_sales,
    count(ltv) AS n_priced,
    sum(ltv) AS total_ltv
FROM sales_ltv_by_state
JOIN prepared_sales USING (sale_id)
GROUP BY ALL
