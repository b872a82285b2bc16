-- Domain-to-institution map with flags and partnership month.
SELECT unnest(domains) AS domain, display_name,
  coalesce(courses_nonbillable, false) AS courses_free,
  coalesce(include_in_consolidated, false) AS consolidated,
  CAST(try_strptime(partnership_start, '%Y-%m') AS DATE) AS partner_since
FROM institutions
