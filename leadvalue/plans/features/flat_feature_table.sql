-- The feature table as it is saved. Each feed's numbers are listed by name, the order they are packed in.
SELECT
    COLUMNS(lambda name: NOT regexp_matches(name, '^(jrn_|zcta|tu_)')),
    jrn_response_audit_age, jrn_response_audit_authentic, jrn_response_audit_consumer_dupe_check,
    jrn_response_audit_consumer_five_minutes, jrn_response_audit_consumer_hour,
    jrn_response_audit_consumer_twelve_consumer_day, jrn_response_audit_consumer_twelve_hours,
    jrn_response_audit_consumer_week, jrn_response_audit_data_integrity, jrn_response_audit_device_day,
    jrn_response_audit_device_five_minutes, jrn_response_audit_device_hour, jrn_response_audit_device_twelve_hours,
    jrn_response_audit_device_week, jrn_response_audit_duration, jrn_response_audit_entity_value,
    jrn_response_audit_ip_day, jrn_response_audit_ip_five_minutes, jrn_response_audit_ip_hour,
    jrn_response_audit_ip_twelve_hours, jrn_response_audit_ip_week, jrn_response_audit_lead_age,
    jrn_response_audit_lead_day, jrn_response_audit_lead_dupe, jrn_response_audit_lead_dupe_check,
    jrn_response_audit_lead_duration, jrn_response_audit_lead_five_minutes, jrn_response_audit_lead_hour,
    jrn_response_audit_lead_twelve_hours, jrn_response_audit_lead_week,
    COLUMNS('^zcta_(?:l.*itude|cms_.*|usc_.*)'),
    tu_zip, tu_city, tu_state, tu_contact_score, tu_credit_score, tu_demo_affiliation_conservative,
    tu_demo_affiliation_liberal, tu_demo_age_years, tu_demo_children_no, tu_demo_children_yes,
    tu_demo_education_years, tu_demo_homeowner_no, tu_demo_homeowner_yes, tu_demo_homevalue_dollars,
    tu_demo_income_dollars, tu_demo_resident_years, tu_demo_occupation_first
FROM feed_matches
