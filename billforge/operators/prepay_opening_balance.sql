-- Opening prepay balance per contact group for 2025-06.
WITH g AS (SELECT DISTINCT group_name FROM prepay_contacts),
c AS (SELECT group_name, sum(credit) AS s FROM prepay_credits
      WHERE CAST(try_strptime(month, '%Y-%m') AS DATE) <= DATE '2025-06-01' GROUP BY group_name),
d AS (SELECT group_name, sum(debit) AS s FROM prepay_debits
      WHERE CAST(try_strptime(month, '%Y-%m') AS DATE) < DATE '2025-06-01' GROUP BY group_name)
SELECT g.group_name, CAST(coalesce(c.s, 0) - coalesce(d.s, 0) AS DECIMAL(21,2)) AS opening
FROM g LEFT JOIN c USING (group_name) LEFT JOIN d USING (group_name)
