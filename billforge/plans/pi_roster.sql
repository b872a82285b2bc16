-- Named PIs of 2025-06 and whether any line can take the new-PI credit.
-- after: discounted_lines
SELECT pi, has_eligible FROM roster
