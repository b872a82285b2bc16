-- Institution of each 2025-06 line by the longest listed domain suffix of its PI.
-- after: discounted_lines
SELECT source_file, line_no, pi, institution FROM asg
