-- Field errors of the institution list: missing fields, bad months, bad domains.
SELECT display_name, 'display_name' AS field, CAST(NULL AS VARCHAR) AS value, 'missing' AS problem
FROM institutions WHERE display_name IS NULL OR display_name = ''
UNION ALL
SELECT display_name, 'domains', NULL, 'missing' FROM institutions WHERE domains IS NULL OR len(domains) = 0
UNION ALL
SELECT display_name, 'partnership_start', partnership_start, 'bad_month' FROM institutions
WHERE partnership_start IS NOT NULL AND NOT regexp_full_match(partnership_start, '[0-9]{4}-(0?[1-9]|1[0-2])')
UNION ALL
SELECT display_name, 'domains', d, 'bad_domain' FROM (SELECT display_name, unnest(domains) AS d FROM institutions)
WHERE d IS NULL OR NOT regexp_full_match(d, '([A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?\.)+[A-Za-z]{1,63}')
