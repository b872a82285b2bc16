-- Registry overwrite of the 2025-06 lines on (allocation_id, cluster).
-- after: discounted_lines
SELECT source_file, line_no, allocation_id, cluster, allocation, pi, institution_code, is_course, matched FROM enr
