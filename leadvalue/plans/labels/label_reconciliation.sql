-- Every id among the applications or the labels, and whether the two agree on it.
SELECT
    coalesce(a.application_id, l.post_raw_application_id) AS application_id,
    count(l.post_raw_row_no) AS n_labels,
    min(l.post_raw_ltv_calculated) AS min_ltv,
    max(l.post_raw_ltv_calculated) AS max_ltv,
    CASE
        WHEN count(a.application_id) = 0 THEN 'orphan'
        WHEN n_labels = 0 THEN 'unlabelled'
        WHEN min_ltv IS NULL THEN 'no_amount'
        WHEN min_ltv <> max_ltv THEN 'conflict'
        ELSE 'ok'
    END AS outcome
FROM application_extract a
FULL JOIN (FROM label_table WHERE post_raw_application_id IS NOT NULL) l ON a.application_id = l.post_raw_application_id
GROUP BY 1
