-- The role, family and gaps of every training table column.
SELECT
    column_name,
    CASE
        WHEN column_name = 'ltv' THEN 'label'
        WHEN contains(column_name, 'post_raw') THEN 'leak'
        WHEN any_value(cell.kind) IN ('VARCHAR', 'BOOLEAN') OR contains(column_name, 'zip') THEN 'categorical'
        ELSE 'numeric'
    END AS column_role,
    coalesce(nullif(regexp_extract(column_name, '^(jrn|zcta|tu|post_raw)_', 1), ''), 'base') AS family,
    count(*) FILTER (cell.is_null) AS n_null
FROM (SELECT {'kind': typeof(COLUMNS('.*')), 'is_null': COLUMNS('.*') IS NULL} AS '\0' FROM flat_training_table)
UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
