-- Billable lines of 2025-06 without a PI, and override rules naming no cluster.
-- after: discounted_lines
SELECT 'billable_missing_pi' AS kind, source_file || ':' || CAST(line_no AS VARCHAR) AS subject FROM cls
WHERE is_billable AND missing_pi
UNION ALL SELECT DISTINCT 'override_without_cluster', name FROM rules WHERE override AND cluster IS NULL
