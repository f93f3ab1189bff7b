-- Per audit and bureau feature, the values whose feed row came on a later day than their application.
WITH dated AS (
    SELECT f.owner_phone, lower(first_name) AS first_name, lower(last_name) AS last_name, tcpa_universal_id,
        try_strptime(sk_submitted_date::VARCHAR, '%Y%m%d')::DATE AS submitted
    FROM application_features f
    JOIN application_extract USING (application_id)
    LEFT JOIN (SELECT DISTINCT leadid, tcpa_universal_id FROM leads WHERE product = 'MEDICARE') ON leadid = f.lead_id
    WHERE interaction_day IS NOT NULL
), audit_cells AS (
    SELECT * FROM lead_audits UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS('^response_audit_')))
), bureau_cells AS (
    SELECT * FROM (
        SELECT
            bureau_id, created_at, phone_number AS owner_phone, lower(first_name) AS first_name,
            lower(last_name) AS last_name, COLUMNS('^(?:zip|city|state|demo_o.*)$') IS NOT NULL AS 'tu_\0',
            isfinite(try_cast(if(json_valid(scores), scores, NULL) ->> '$[0][2]' AS DOUBLE)) AS tu_contact_score,
            isfinite(try_cast(if(json_valid(scores), scores, NULL) ->> '$[1][2]' AS DOUBLE)) AS tu_credit_score,
            isfinite(COLUMNS('^demo_[^o].*')) AS 'tu_\0'
        FROM bureau_events
    ) UNPIVOT INCLUDE NULLS (is_known FOR feature IN (COLUMNS('^tu_')))
), delays AS (
    SELECT 'jrn_' || name AS feature, arrived::DATE - submitted AS delay, true AS is_present
    FROM dated JOIN (
        SELECT tcpa_universal_id, name, first(received_at ORDER BY audit_id) AS arrived
        FROM audit_cells WHERE x IS NOT NULL GROUP BY ALL
    ) USING (tcpa_universal_id)
    UNION ALL
    SELECT feature, arrived::DATE - submitted, true
    FROM dated JOIN (
        SELECT owner_phone, first_name, last_name, feature, first(created_at ORDER BY bureau_id) AS arrived
        FROM bureau_cells WHERE is_known GROUP BY ALL
    ) USING (owner_phone, first_name, last_name)
)
SELECT
    feature, (SELECT count(*) FROM dated) AS n_applications, count(is_present) AS n_present,
    count(*) FILTER (delay > 0) AS n_late, count(is_present) - count(delay) AS n_undated,
    avg(delay) FILTER (delay > 0) AS mean_days_late, (max(delay) FILTER (delay > 0))::INTEGER AS max_days_late
FROM (SELECT 'jrn_' || name AS feature FROM audit_cells UNION SELECT feature FROM bureau_cells)
LEFT JOIN delays USING (feature)
GROUP BY feature
