-- The nulls of every audit column, and whether it holds one value once they are read as 0 or false.
SELECT
    column_name,
    count(*) - count(x) AS n_null,
    count(DISTINCT [
        coalesce(x, CASE WHEN column_name ^@ 'response_audit_' THEN '0' WHEN column_name = 'is_first_party' THEN 'false' END)
    ]) <= 1 AS is_constant
FROM (SELECT COLUMNS(*)::VARCHAR FROM lead_audits)
UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
