-- Project name of each 2025-06 line from its enriched allocation.
-- after: discounted_lines
SELECT source_file, line_no, allocation, regexp_replace(allocation, '-[^-]*$', '') AS project FROM enr
