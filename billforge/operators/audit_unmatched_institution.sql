-- PIs of 2025-06 matching no institution domain, and lines with no PI.
-- after: discounted_lines
SELECT pi, count(*) AS lines FROM asg WHERE pi IS NOT NULL AND institution = '' GROUP BY pi
UNION ALL SELECT NULL, count(*) FROM asg WHERE pi IS NULL HAVING count(*) > 0
