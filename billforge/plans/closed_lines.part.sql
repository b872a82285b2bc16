-- The closed 2025-06 lines.
-- after: discounted_lines
,
vfacts AS (
  SELECT *, CAST(CASE WHEN contains(su_type, 'GPU-A100') THEN (SELECT value FROM rates_now WHERE name = 'Vendor GPU-A100 Charge')
    WHEN contains(su_type, 'GPU-H100') THEN (SELECT value FROM rates_now WHERE name = 'Vendor GPU-H100 Charge') ELSE '0' END AS DECIMAL(21,2)) AS vendor_rate
  FROM facts
), closed AS (
  SELECT * REPLACE (vendor_rate AS vendor_rate), CAST(su_hours * vendor_rate AS DECIMAL(21,2)) AS vendor_charge FROM vfacts
)
