-- Lines of 2025-06 that qualify for the sponsor subsidy.
-- after: discounted_lines
SELECT source_file, line_no, pi, institution,
  is_billable AND NOT missing_pi AND coalesce(institution = 'Bayview University', false) AS eligible FROM cls
