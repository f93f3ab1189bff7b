-- Each labelled sale with the mean and variance of the training labels of its carrier, state and gender.
WITH grouped AS (
    SELECT split, ltv, unnest(['carrier_hc', 'state', 'gender']) AS group_column, unnest([carrier_hc, state, gender]) AS level
    FROM split_sales
    WHERE isfinite(ltv)
),
own AS (
    SELECT group_column, level, avg(ltv) AS mean, var_pop(ltv) AS spread FROM grouped WHERE split = 'train' GROUP BY ALL
),
whole AS (
    SELECT group_column, avg(ltv) AS mean, var_pop(ltv) AS spread, count(*) AS n_train
    FROM grouped
    WHERE split = 'train'
    GROUP BY ALL
)
SELECT
    g.group_column, split, ltv, n_train,
    coalesce(own.mean, whole.mean) AS prediction,
    coalesce(own.spread, whole.spread) AS variance
FROM grouped g
LEFT JOIN own ON own.group_column = g.group_column AND own.level IS NOT DISTINCT FROM g.level
LEFT JOIN whole ON whole.group_column = g.group_column
