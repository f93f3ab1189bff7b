-- The smoothed mean label of each sale's ZIP area among the training rows outside its own fold.
WITH labelled AS (
    SELECT sale_id, split, if(split = 'train', id_hash % 5, NULL)::INTEGER AS fold, if(isfinite(zcta), zcta, NULL) AS area, ltv
    FROM split_sales
    WHERE isfinite(ltv)
),
pools AS (
    SELECT own.fold, other.area, other.ltv
    FROM (SELECT DISTINCT fold FROM labelled) own
    JOIN labelled other ON other.split = 'train' AND other.fold IS DISTINCT FROM own.fold
)
SELECT
    sale_id, split, labelled.fold,
    coalesce(n, 0) AS n_seen,
    (coalesce(total, 0) + 10 * pool_mean) / (n_seen + 10) AS encoded
FROM labelled
LEFT JOIN (SELECT fold, avg(ltv) AS pool_mean FROM pools GROUP BY fold) m ON m.fold IS NOT DISTINCT FROM labelled.fold
LEFT JOIN (SELECT fold, area, count(*) AS n, sum(ltv) AS total FROM pools GROUP BY fold, area) a
    ON a.fold IS NOT DISTINCT FROM labelled.fold AND a.area IS NOT DISTINCT FROM labelled.area
