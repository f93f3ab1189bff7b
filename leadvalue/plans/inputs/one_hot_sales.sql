-- The indicators that each sale sets.
WITH cells AS (
    SELECT
        sale_id,
        unnest(range(6)) AS column_no,
        unnest(['gender', 'state', 'type_hc', 'carrier_hc', 'contract_hc', 'effective_month']) AS column_name,
        unnest([gender, state, type_hc, carrier_hc, contract_hc, effective_month::VARCHAR]) AS level
    FROM synthetic_sales
),
numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY column_no, if(column_no = 5, try_cast(level AS INTEGER), 0), level) - 1 AS indicator
    FROM cells
    WHERE level IS NOT NULL
)
SELECT
    sale_id,
    (SELECT count(DISTINCT indicator) FROM numbered)::INTEGER AS n_indicators,
    coalesce(list(indicator::INTEGER ORDER BY indicator) FILTER (level IS NOT NULL), []) AS ones,
    coalesce(list(column_name || '_' || level ORDER BY indicator) FILTER (level IS NOT NULL), []) AS one_names
FROM synthetic_sales
LEFT JOIN numbered USING (sale_id)
GROUP BY sale_id
