-- The errors of the carrier baseline on each side.
SELECT
    split,
    count(*) AS n_rows,
    avg(abs(ltv - prediction)) AS mae,
    median(abs(ltv - prediction)) AS median_abs_error,
    sqrt(avg((ltv - prediction) ** 2)) AS rmse,
    1 - rmse ** 2 / nullif(var_pop(ltv), 0) AS r2,
    if(n_train > 2, 1 - (1 - r2) * (n_train - 1) / (n_train - 2), NULL) AS adjusted_r2,
    avg(prediction) AS mean_prediction,
    avg(sqrt(variance)) AS mean_stdev
FROM baseline_predictions
WHERE group_column = 'carrier_hc'
GROUP BY split, n_train
