-- One row per model input row and numeric feature, with null as 0.
UNPIVOT (
    SELECT
        row_no, split,
        coalesce(COLUMNS('^(?:interaction_.*|oep|ma_oep|sep|age|jrn_.*|zcta_usc_.*|tu_.*_score|tu_demo_[^o].*)$')::DOUBLE, 0) AS '\0'
    FROM flat_model_input
)
ON COLUMNS(* EXCLUDE (row_no, split)) INTO NAME feature VALUE x
