-- The feature table, with how each row differs from the table built from the rows before 2021-11-15.
SELECT
    now.*,
    CASE
        WHEN early.application_id IS NULL THEN 'inserted'
        WHEN now IS DISTINCT FROM early THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM feature_table now
LEFT JOIN (
    WITH
        applications AS (FROM main.applications WHERE sk_submitted_date < 20211115),
        call_records AS (FROM main.call_records WHERE call_time < '2021-11-15'),
        lead_audits AS (FROM main.lead_audits WHERE received_at < '2021-11-15'),
        bureau_events AS (FROM main.bureau_events WHERE created_at < '2021-11-15')
    FROM (${feature_table})
) early ON early.application_id = now.application_id
