-- What each budget spent in 2025-06, per discount and key.
-- after: discounted_lines
SELECT 'su_credit' AS kind, k AS key, CAST(sum(applied) AS DECIMAL(21,2)) AS used FROM su_a GROUP BY k
UNION ALL SELECT 'new_pi_credit', k, CAST(sum(applied) AS DECIMAL(21,2)) FROM np_a GROUP BY k
UNION ALL SELECT 'subsidy', k, CAST(sum(applied) AS DECIMAL(21,2)) FROM sb_a GROUP BY k
UNION ALL SELECT 'prepay', k, CAST(sum(applied) AS DECIMAL(21,2)) FROM pp_a GROUP BY k
