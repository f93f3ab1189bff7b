-- Present and distinct values of every bureau column.
SELECT column_name, count(x) AS n_present, count(DISTINCT x) AS n_distinct
FROM (
    SELECT
        COLUMNS(lambda name: NOT regexp_matches(name, '^demo_[^o]'))::VARCHAR,
        if(isfinite(COLUMNS('^demo_[^o].*')), if(COLUMNS('^demo_[^o].*') = 0, 0, COLUMNS('^demo_[^o].*')), NULL)::VARCHAR AS '\0'
    FROM bureau_events
)
UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
