-- The first known scores and demographics of every person in the bureau feed.
WITH scored AS (
    SELECT
        bureau_id, phone_number, lower(first_name) AS first_name, lower(last_name) AS last_name,
        zip[:5] AS zip, city, state,
        try_cast(if(json_valid(scores), scores, NULL) ->> '$[0][2]' AS DOUBLE) AS number_contact_score,
        try_cast(if(json_valid(scores), scores, NULL) ->> '$[1][2]' AS DOUBLE) AS number_credit_score,
        COLUMNS('^demo_[^o].*') AS 'number_\0',
        demo_occupation_first
    FROM bureau_events
    WHERE phone_number IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
)
SELECT
    phone_number AS tu_phone_number, first_name AS tu_first_name, last_name AS tu_last_name,
    arg_min(COLUMNS('^(?:zip|city|state)$'), bureau_id) AS 'tu_\0',
    arg_min(if(isfinite(COLUMNS('^number_(.*)')), COLUMNS('^number_(.*)'), NULL), bureau_id) AS 'tu_\1',
    arg_min(demo_occupation_first, bureau_id) AS tu_demo_occupation_first
FROM scored
GROUP BY phone_number, first_name, last_name
