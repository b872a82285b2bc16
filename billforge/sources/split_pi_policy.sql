-- Nonbillable PIs (no SU type list) and per-PI exempt SU types.
SELECT DISTINCT username, true AS nonbillable, CAST(NULL AS VARCHAR) AS su_type
FROM pi_policy WHERE non_billed_su_types IS NULL
UNION
SELECT DISTINCT username, false AS nonbillable, unnest(non_billed_su_types) AS su_type
FROM pi_policy WHERE non_billed_su_types IS NOT NULL
