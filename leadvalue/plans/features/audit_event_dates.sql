-- The parsed time and calendar parts of each audit.
SELECT DISTINCT
    audit_id,
    CASE WHEN regexp_full_match(event_date, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *')
        THEN try_cast(trim(event_date, ' ') AS TIMESTAMP)
    END AS event_time,
    day(event_time)::INTEGER AS jrn_event_day,
    month(event_time)::INTEGER AS jrn_event_month,
    year(event_time)::INTEGER AS jrn_event_year,
    event_date IS NOT NULL AND event_time IS NULL AS is_invalid
FROM lead_audits
