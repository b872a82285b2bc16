-- Each named rate in force in 2025-06.
SELECT name, arg_max(value, CAST(try_strptime(from_month, '%Y-%m') AS DATE)) AS value
FROM rates
WHERE CAST(try_strptime(from_month, '%Y-%m') AS DATE) <= DATE '2025-06-01'
  AND (until_month IS NULL OR DATE '2025-06-01' <= CAST(try_strptime(until_month, '%Y-%m') AS DATE))
GROUP BY name
