-- Vendor rate and charge of each 2025-06 line by SU type substring.
WITH RECURSIVE feeds(feed_rank, feed) AS (
  VALUES (0, 'ktest'), (1, 'kprod'), (2, 'kedu'), (3, 'kbcn'), (4, 'VM Compute'), (5, 'VM Storage')
),
lines AS (
  SELECT u.*, coalesce(f.feed_rank, 6) AS r
  FROM usage_lines u LEFT JOIN feeds f ON regexp_extract(u.source_file, '([^/]*) [^ /]*\.csv$', 1) = f.feed
  WHERE u.feed_month = '2025-06'
),
norm AS (
  SELECT * REPLACE (CASE cluster WHEN 'LEGACY-VM' THEN 'vmcloud' WHEN 'LEGACY-K8S' THEN 'kprod'
    WHEN 'LEGACY-K8S-EDU' THEN 'kedu' ELSE cluster END AS cluster) FROM lines
),
reg AS (
  SELECT allocation_id, cluster, allocation_name, pi, institution_code, is_course FROM (
    SELECT
      element_at(attributes, 'Allocated Project ID')[1] AS allocation_id,
      CASE resource.name WHEN 'LEGACY-VM' THEN 'vmcloud' WHEN 'LEGACY-K8S' THEN 'kprod'
        WHEN 'LEGACY-K8S-EDU' THEN 'kedu' ELSE resource.name END AS cluster,
      element_at(attributes, 'Allocated Project Name')[1] AS allocation_name,
      project.pi AS pi,
      CASE WHEN len(element_at(attributes, 'Institution-Specific Code')) > 0
        THEN element_at(attributes, 'Institution-Specific Code')[1] ELSE 'N/A' END AS institution_code,
      coalesce(lower(element_at(attributes, 'Is Course?')[1]) = 'yes', false) AS is_course,
      export_pos
    FROM allocation_registry
    WHERE len(element_at(attributes, 'Allocated Project ID')) > 0
      AND len(element_at(attributes, 'Allocated Project Name')) > 0
      AND project.pi IS NOT NULL AND resource.name IS NOT NULL
  ) QUALIFY row_number() OVER (PARTITION BY allocation_id, cluster ORDER BY export_pos DESC) = 1
),
enr AS (
  SELECT n.* REPLACE (
      CASE WHEN g.hit THEN g.allocation_name ELSE n.allocation END AS allocation,
      CASE WHEN g.hit THEN g.pi ELSE n.pi END AS pi,
      CASE WHEN g.hit THEN g.institution_code ELSE n.institution_code END AS institution_code),
    CASE WHEN g.hit THEN g.is_course ELSE false END AS is_course,
    coalesce(g.hit, false) AS matched
  FROM norm n LEFT JOIN (SELECT *, true AS hit FROM reg) g
    ON n.allocation_id = g.allocation_id AND n.cluster = g.cluster
),
parts AS (
  SELECT line_no, string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ',') AS f FROM pi_aliases
), per AS (
  SELECT f[1] AS canonical, min(line_no) AS first_line, arg_max(f[2:], line_no) AS aliases FROM parts GROUP BY f[1]
), al AS (
  SELECT DISTINCT canonical, first_line, unnest(aliases) AS alias FROM per
), first_claim AS (
  SELECT alias, arg_min(canonical, first_line) AS cur, min(first_line) AS at_line FROM al GROUP BY alias
), chain(alias, cur, at_line, depth) AS (
  SELECT alias, cur, at_line, 0 FROM first_claim
  UNION ALL
  SELECT c.alias, n.canonical, n.first_line, c.depth + 1
  FROM chain c JOIN al n ON n.alias = c.cur AND n.first_line > c.at_line
  WHERE n.first_line = (SELECT min(m.first_line) FROM al m WHERE m.alias = c.cur AND m.first_line > c.at_line)
), resolution AS (
  SELECT alias, arg_max(cur, depth) AS canonical FROM chain GROUP BY alias
), res AS (
  SELECT e.* REPLACE (coalesce(z.canonical, e.pi) AS pi), e.pi AS pi_in
  FROM enr e LEFT JOIN resolution z ON e.pi = z.alias
),
dom AS (
  SELECT unnest(domains) AS domain, display_name FROM institutions
), pis AS (
  SELECT DISTINCT pi, string_split(regexp_extract(pi, '[^@]*$'), '.') AS labels FROM res WHERE pi IS NOT NULL
), suf AS (
  SELECT pi, i, array_to_string(labels[i:], '.') AS suffix
  FROM pis, LATERAL (SELECT unnest(range(1, len(labels) + 1)) AS i)
), best AS (
  SELECT s.pi, arg_min(d.display_name, s.i) AS inst FROM suf s JOIN dom d ON s.suffix = d.domain GROUP BY s.pi
), asg AS (
  SELECT r.* REPLACE (CASE WHEN r.pi IS NULL THEN r.institution ELSE coalesce(b.inst, '') END AS institution)
  FROM res r LEFT JOIN best b ON r.pi = b.pi
),
rates_now AS (
  SELECT name, arg_max(value, CAST(try_strptime(from_month, '%Y-%m') AS DATE)) AS value FROM rates
  WHERE CAST(try_strptime(from_month, '%Y-%m') AS DATE) <= DATE '2025-06-01'
    AND (until_month IS NULL OR DATE '2025-06-01' <= CAST(try_strptime(until_month, '%Y-%m') AS DATE))
  GROUP BY name
)
SELECT source_file, line_no, su_type, su_hours, vr AS vendor_rate, CAST(su_hours * vr AS DECIMAL(21,2)) AS vendor_charge
FROM (SELECT *, CAST(CASE WHEN contains(su_type, 'GPU-A100') THEN (SELECT value FROM rates_now WHERE name = 'Vendor GPU-A100 Charge')
  WHEN contains(su_type, 'GPU-H100') THEN (SELECT value FROM rates_now WHERE name = 'Vendor GPU-H100 Charge') ELSE '0' END AS DECIMAL(21,2)) AS vr FROM asg)
