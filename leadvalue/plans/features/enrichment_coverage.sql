-- How many applications each feed reaches, per state.
SELECT
    bk_state,
    count(*) AS n_applications,
    count(lead_id) AS n_with_lead,
    count(jrn_lead_id) AS n_audit,
    count(zcta_zcta) AS n_zcta,
    count(zcta) AS n_county,
    count(tu_phone_number) AS n_bureau,
    count(jrn_lead_id || zcta_zcta || zcta || tu_phone_number) AS n_all,
    count(*) FILTER (coalesce(jrn_lead_id::VARCHAR, zcta_zcta, zcta, tu_phone_number) IS NULL) AS n_none
FROM feed_matches
GROUP BY bk_state
