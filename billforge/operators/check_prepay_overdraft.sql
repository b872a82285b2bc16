-- Groups overdrawn by an earlier-month debit, checked for 2025-12.
WITH g AS (SELECT DISTINCT group_name FROM prepay_contacts),
c AS (SELECT group_name, sum(credit) AS s FROM prepay_credits
      WHERE CAST(try_strptime(month, '%Y-%m') AS DATE) <= DATE '2025-12-01' GROUP BY group_name),
run AS (
  SELECT d.group_name, d.line_no,
    CAST(coalesce(c.s, 0) - sum(d.debit) OVER (PARTITION BY d.group_name ORDER BY d.line_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(21,2)) AS balance
  FROM prepay_debits d JOIN g USING (group_name) LEFT JOIN c USING (group_name)
  WHERE CAST(try_strptime(d.month, '%Y-%m') AS DATE) < DATE '2025-12-01'
)
SELECT group_name, line_no, balance FROM run WHERE balance < 0
QUALIFY row_number() OVER (PARTITION BY group_name ORDER BY line_no) = 1
