-- Billability of each 2025-06 line under PI, project, cluster and course rules.
-- after: discounted_lines
SELECT source_file, line_no, pi, allocation, cluster, institution, is_course, is_billable FROM cls
