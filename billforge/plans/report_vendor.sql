-- Vendor report of 2025-06.
-- after: closed_lines
SELECT invoice_month, allocation, cluster, institution, su_hours, su_type, vendor_rate, vendor_charge
FROM closed WHERE su_type IN ('K8s GPU-A100', 'VM GPU-A100', 'K8s GPU-H100', 'Metal GPU-H100')
