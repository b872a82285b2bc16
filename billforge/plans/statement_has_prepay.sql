-- Per payable PI of 2025-06: whether its statement shows the prepay columns.
-- after: closed_lines
SELECT pi, bool_or(group_name IS NOT NULL) AS has_prepay FROM closed WHERE is_billable AND NOT missing_pi GROUP BY pi
