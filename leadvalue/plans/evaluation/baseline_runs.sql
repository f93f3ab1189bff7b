-- One run per baseline, and which has the least test RMSE.
SELECT
    'by_' || group_column AS run_name,
    group_column,
    'ltv' AS target,
    avg(abs(ltv - prediction)) FILTER (split = 'train') AS mae_train,
    avg(abs(ltv - prediction)) FILTER (split = 'test') AS mae_test,
    sqrt(avg((ltv - prediction) ** 2) FILTER (split = 'train')) AS rmse_train,
    sqrt(avg((ltv - prediction) ** 2) FILTER (split = 'test')) AS rmse_test,
    rmse_test IS NOT NULL AND row_number() OVER (ORDER BY rmse_test NULLS LAST, run_name) = 1 AS is_best
FROM baseline_predictions
GROUP BY group_column
