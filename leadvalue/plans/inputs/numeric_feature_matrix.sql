-- The numeric features that vary, as one array per row.
WITH cells AS (
    SELECT *, count(DISTINCT x) OVER (PARTITION BY feature) > 1 AS varies FROM numeric_cells
)
SELECT row_no, split, coalesce(list(x ORDER BY feature) FILTER (varies), []) AS features, ltv
FROM cells
JOIN flat_model_input USING (row_no, split)
GROUP BY row_no, split, ltv
