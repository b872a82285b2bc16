-- Lines of 2025-06 without a PI after enrichment and aliases.
-- after: discounted_lines
SELECT source_file, line_no, pi, pi IS NULL AS missing_pi FROM res
