-- Each numeric column of the blended rows, described by origin and side.
SELECT
    origin, split, column_name,
    count(*) AS n_rows, count(x) AS n_present,
    avg(x) AS mean_value, stddev_pop(x) AS stddev_value, min(x) AS min_value, max(x) AS max_value
FROM (SELECT origin, split, COLUMNS('^(?:interaction_.*|age|zcta_usc_.*|ltv)$')::DOUBLE AS '\0' FROM blended_training_set)
UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (origin, split))))
GROUP BY ALL
