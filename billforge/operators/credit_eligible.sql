-- Lines of 2025-06 on which the new-PI credit may be spent (partner limit off).
-- after: discounted_lines
SELECT source_file, line_no, pi, su_type, institution,
  is_billable AND NOT missing_pi AND coalesce(su_type NOT IN ('K8s GPU-A100', 'VM GPU-A100', 'K8s GPU-H100', 'VM GPU-H100'), true) AS eligible
FROM cls
