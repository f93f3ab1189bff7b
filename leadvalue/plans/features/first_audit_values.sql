-- The first known value of each audit measure per consent token.
SELECT
    tcpa_universal_id,
    min(audit_id) AS first_audit_id,
    max(audit_id) AS last_audit_id,
    arg_min(COLUMNS('^response_audit_.*'), audit_id) AS '\0'
FROM lead_audits
WHERE tcpa_universal_id IS NOT NULL
GROUP BY tcpa_universal_id
