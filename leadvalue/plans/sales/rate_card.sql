-- The mean of each rate per carrier and state.
SELECT *
FROM (
    SELECT carrier, state, avg(if(isfinite(COLUMNS('^year.*')), COLUMNS('^year.*'), NULL)) AS '\0'
    FROM commission_rates
    WHERE schedule = 'by_state' AND carrier IS NOT NULL AND state IS NOT NULL
    GROUP BY carrier, state
)
WHERE coalesce(year1_commission_new, year1_replacement_commission, year2_commission) IS NOT NULL
