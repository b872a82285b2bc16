-- Institutions partnered in or before 2025-06.
SELECT display_name, CAST(try_strptime(partnership_start, '%Y-%m') AS DATE) AS partner_since
FROM institutions
WHERE CAST(try_strptime(partnership_start, '%Y-%m') AS DATE) <= DATE '2025-06-01'
