-- The 2025-06 lines after each step up to the last discount, as tables to select from.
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
rr AS (
  SELECT name, start_month, end_month, coalesce(is_billable, false) AS override, clusters,
    start_month IS NOT NULL AND start_month <> '' AS has_start,
    clusters IS NOT NULL AND len(clusters) > 0 AS has_clusters
  FROM project_rules
), timed AS (
  SELECT * FROM rr WHERE has_start
    AND CAST(try_strptime(start_month, '%Y-%m') AS DATE) <= DATE '2025-06-01'
    AND (end_month IS NULL OR DATE '2025-06-01' <= CAST(try_strptime(end_month, '%Y-%m') AS DATE))
), per_cluster AS (
  SELECT name, override, unnest(clusters) AS c FROM rr WHERE NOT has_start AND has_clusters
), rules AS (
  SELECT DISTINCT * FROM (
    SELECT name, unnest(clusters).name AS cluster, true AS timed, override FROM timed WHERE has_clusters
    UNION ALL SELECT name, NULL, true, override FROM timed WHERE NOT has_clusters
    UNION ALL SELECT name, c.name, true, override FROM per_cluster
      WHERE c.start_month IS NOT NULL AND c.start_month <> ''
        AND CAST(try_strptime(c.start_month, '%Y-%m') AS DATE) <= DATE '2025-06-01'
        AND (c.end_month IS NULL OR DATE '2025-06-01' <= CAST(try_strptime(c.end_month, '%Y-%m') AS DATE))
    UNION ALL SELECT name, c.name, false, override FROM per_cluster WHERE c.start_month IS NULL OR c.start_month = ''
    UNION ALL SELECT name, NULL, false, override FROM rr WHERE NOT has_start AND NOT has_clusters
  )
), allc AS (
  SELECT DISTINCT lower(name) AS n FROM rules WHERE cluster IS NULL
), pair AS (
  SELECT lower(name) AS n, cluster, bool_or(override) AS ovr FROM rules GROUP BY lower(name), cluster
),
nbpi AS (
  SELECT DISTINCT username FROM pi_policy WHERE non_billed_su_types IS NULL
), freeinst AS (
  SELECT DISTINCT display_name FROM institutions WHERE coalesce(courses_nonbillable, false)
), cls AS (
  SELECT x.*, ((a.n IS NULL AND p.n IS NULL AND coalesce(x.cluster NOT IN ('ktest', 'kbcn'), true)) OR coalesce(p.ovr, false)) AND nb.username IS NULL
      AND NOT (coalesce(x.is_course, false) AND fi.display_name IS NOT NULL) AS is_billable,
    x.pi IS NULL AS missing_pi
  FROM asg x LEFT JOIN allc a ON lower(x.allocation) = a.n
  LEFT JOIN pair p ON lower(x.allocation) = p.n AND x.cluster IS NOT DISTINCT FROM p.cluster
  LEFT JOIN nbpi nb ON x.pi = nb.username
  LEFT JOIN freeinst fi ON x.institution = fi.display_name
),
rates_now AS (
  SELECT name, arg_max(value, CAST(try_strptime(from_month, '%Y-%m') AS DATE)) AS value FROM rates
  WHERE CAST(try_strptime(from_month, '%Y-%m') AS DATE) <= DATE '2025-06-01'
    AND (until_month IS NULL OR DATE '2025-06-01' <= CAST(try_strptime(until_month, '%Y-%m') AS DATE))
  GROUP BY name
),
rid_lines AS (
  SELECT row_number() OVER (ORDER BY r, source_file, line_no) AS rid, * FROM cls
), ex AS (
  SELECT DISTINCT username, unnest(non_billed_su_types) AS su_type FROM pi_policy WHERE non_billed_su_types IS NOT NULL
), partners AS (
  SELECT display_name FROM institutions WHERE CAST(try_strptime(partnership_start, '%Y-%m') AS DATE) <= DATE '2025-06-01'
), s0 AS (
  SELECT x.*, ex.username IS NOT NULL AS su_elig,
    x.is_billable AND NOT x.missing_pi
      AND coalesce(x.su_type NOT IN ('K8s GPU-A100', 'VM GPU-A100', 'K8s GPU-H100', 'VM GPU-H100'), true)
      AND (lower((SELECT value FROM rates_now WHERE name = 'Limit New PI Credit to Partners')) <> 'true'
           OR x.institution IN (SELECT display_name FROM partners)) AS ce,
    x.is_billable AND NOT x.missing_pi AND coalesce(x.institution = 'Bayview University', false) AS se,
    CAST(NULL AS DECIMAL(21,2)) AS credit, CAST(NULL AS VARCHAR) AS credit_code,
    x.cost AS balance, x.cost AS pi_balance, CAST(0 AS DECIMAL(21,2)) AS subsidy
  FROM rid_lines x LEFT JOIN ex ON x.pi = ex.username AND x.su_type = ex.su_type
), su_e AS (
  SELECT rid, pi AS k, pi_balance AS b, r, source_file, line_no FROM s0 WHERE su_elig
), su_r AS (
  SELECT *, sum(b) OVER (PARTITION BY k ORDER BY r, source_file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM su_e
), su_p AS (
  SELECT *, max(run) OVER (PARTITION BY k ORDER BY r, source_file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak FROM su_r
), su_a AS (
  SELECT e.rid, e.k, CAST(least(e.b, B.b - (e.run - e.b)) AS DECIMAL(21,2)) AS applied
  FROM su_p e JOIN (SELECT pi AS k, CAST(sum(cost) AS DECIMAL(21,2)) AS b FROM s0 WHERE su_elig GROUP BY pi) B ON e.k IS NOT DISTINCT FROM B.k
  WHERE B.b IS NOT NULL AND B.b <> 0 AND (e.peak IS NULL OR e.peak < B.b)
), s1 AS (
  SELECT s.* REPLACE (
      CASE WHEN a.rid IS NOT NULL THEN CAST(coalesce(s.credit, 0) + a.applied AS DECIMAL(21,2)) ELSE s.credit END AS credit,
      CASE WHEN a.rid IS NOT NULL THEN CASE WHEN s.credit_code IS NULL THEN '0005' ELSE s.credit_code || ',0005' END ELSE s.credit_code END AS credit_code,
      CASE WHEN a.rid IS NOT NULL THEN CAST(s.balance - a.applied AS DECIMAL(21,2)) ELSE s.balance END AS balance,
      CASE WHEN a.rid IS NOT NULL THEN CAST(s.pi_balance - a.applied AS DECIMAL(21,2)) ELSE s.pi_balance END AS pi_balance),
    a.rid IS NOT NULL AS su_touched, a.applied AS su_applied
  FROM s0 s LEFT JOIN su_a a ON s.rid = a.rid
), ages AS (
  SELECT p.pi, l.first_invoice_month, l.initial_credits, l.used_1, l.used_2, l.pi IS NOT NULL AS in_ledger,
    CAST(CASE WHEN l.pi IS NULL THEN 0 ELSE (2025 * 12 + 6) - (year(try_strptime(l.first_invoice_month, '%Y-%m')) * 12
      + month(try_strptime(l.first_invoice_month, '%Y-%m'))) END AS INTEGER) AS age
  FROM (SELECT DISTINCT pi FROM s1 WHERE pi IS NOT NULL) p LEFT JOIN credit_ledger l ON p.pi = l.pi
), roster AS (
  SELECT pi, bool_or(ce) AS has_eligible FROM s1 WHERE pi IS NOT NULL GROUP BY pi
), bnew AS (
  SELECT g.pi AS k, g.age, r.has_eligible,
    CAST(CASE WHEN g.age = 0 AND r.has_eligible THEN CAST((SELECT value FROM rates_now WHERE name = 'New PI Credit') AS DECIMAL(21,2))
      WHEN g.age = 1 THEN g.initial_credits - g.used_1 END AS DECIMAL(21,2)) AS b
  FROM ages g JOIN roster r ON g.pi = r.pi
), np_e AS (
  SELECT rid, pi AS k, pi_balance AS b, r, source_file, line_no FROM s1 WHERE ce
), np_r AS (
  SELECT *, sum(b) OVER (PARTITION BY k ORDER BY r, source_file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM np_e
), np_p AS (
  SELECT *, max(run) OVER (PARTITION BY k ORDER BY r, source_file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak FROM np_r
), np_a AS (
  SELECT e.rid, e.k, CAST(least(e.b, B.b - (e.run - e.b)) AS DECIMAL(21,2)) AS applied
  FROM np_p e JOIN (SELECT k, b FROM bnew) B ON e.k IS NOT DISTINCT FROM B.k
  WHERE B.b IS NOT NULL AND B.b <> 0 AND (e.peak IS NULL OR e.peak < B.b)
), s2 AS (
  SELECT s.* REPLACE (
      CASE WHEN a.rid IS NOT NULL THEN CAST(coalesce(s.credit, 0) + a.applied AS DECIMAL(21,2)) ELSE s.credit END AS credit,
      CASE WHEN a.rid IS NOT NULL THEN CASE WHEN s.credit_code IS NULL THEN '0002' ELSE s.credit_code || ',0002' END ELSE s.credit_code END AS credit_code,
      CASE WHEN a.rid IS NOT NULL THEN CAST(s.balance - a.applied AS DECIMAL(21,2)) ELSE s.balance END AS balance,
      CASE WHEN a.rid IS NOT NULL THEN CAST(s.pi_balance - a.applied AS DECIMAL(21,2)) ELSE s.pi_balance END AS pi_balance),
    a.rid IS NOT NULL AS np_touched, a.applied AS np_applied,
    regexp_replace(s.allocation, '-[^-]*$', '') AS project
  FROM s1 s LEFT JOIN np_a a ON s.rid = a.rid
), sb_e AS (
  SELECT rid, pi AS k, pi_balance AS b, r, source_file, line_no FROM s2 WHERE se
), sb_r AS (
  SELECT *, sum(b) OVER (PARTITION BY k ORDER BY r, source_file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM sb_e
), sb_p AS (
  SELECT *, max(run) OVER (PARTITION BY k ORDER BY r, source_file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak FROM sb_r
), sb_a AS (
  SELECT e.rid, e.k, CAST(least(e.b, B.b - (e.run - e.b)) AS DECIMAL(21,2)) AS applied
  FROM sb_p e JOIN (SELECT DISTINCT pi AS k, CAST((SELECT value FROM rates_now WHERE name = 'Sponsor Subsidy') AS DECIMAL(21,2)) AS b FROM s2) B ON e.k IS NOT DISTINCT FROM B.k
  WHERE B.b IS NOT NULL AND B.b <> 0 AND (e.peak IS NULL OR e.peak < B.b)
), s3 AS (
  SELECT s.* REPLACE (
      CASE WHEN a.rid IS NOT NULL THEN CAST(s.subsidy + a.applied AS DECIMAL(21,2)) ELSE s.subsidy END AS subsidy,
      CASE WHEN a.rid IS NOT NULL THEN CAST(s.pi_balance - a.applied AS DECIMAL(21,2)) ELSE s.pi_balance END AS pi_balance),
    a.rid IS NOT NULL AS sb_touched, a.applied AS sb_applied
  FROM s2 s LEFT JOIN sb_a a ON s.rid = a.rid
), memb AS (
  SELECT DISTINCT group_name, project FROM prepay_projects
  WHERE CAST(try_strptime(start_date, '%Y-%m') AS DATE) <= DATE '2025-06-01' AND DATE '2025-06-01' <= CAST(try_strptime(end_date, '%Y-%m') AS DATE)
), pick AS (
  SELECT m.project, arg_max(struct_pack(g := c.group_name, e := c.contact_email, mg := c.managed), struct_pack(l := c.line_no, g := c.group_name)) AS s
  FROM memb m JOIN prepay_contacts c ON m.group_name = c.group_name GROUP BY m.project
), cpis AS (
  SELECT DISTINCT s.e AS pi, string_split(regexp_extract(s.e, '[^@]*$'), '.') AS labels FROM pick WHERE s.e IS NOT NULL
), csuf AS (
  SELECT pi, i, array_to_string(labels[i:], '.') AS suffix FROM cpis, LATERAL (SELECT unnest(range(1, len(labels) + 1)) AS i)
), cbest AS (
  SELECT s.pi, arg_min(d.display_name, s.i) AS inst FROM csuf s JOIN dom d ON s.suffix = d.domain GROUP BY s.pi
), grp AS (
  SELECT p.project, p.s.g AS group_name, p.s.e AS contact_email, coalesce(b.inst, '') AS group_institution,
    coalesce(lower(p.s.mg) = 'yes', false) AS group_managed
  FROM pick p LEFT JOIN cbest b ON p.s.e = b.pi
), s4 AS (
  SELECT s.* REPLACE (CASE WHEN g.project IS NOT NULL THEN g.contact_email ELSE s.invoice_email END AS invoice_email),
    g.group_name, g.group_institution, g.group_managed
  FROM s3 s LEFT JOIN grp g ON s.project = g.project
), opening AS (
  SELECT gg.group_name AS k, CAST(coalesce(c.s, 0) - coalesce(d.s, 0) AS DECIMAL(21,2)) AS b
  FROM (SELECT DISTINCT group_name FROM prepay_contacts) gg
  LEFT JOIN (SELECT group_name, sum(credit) AS s FROM prepay_credits
    WHERE CAST(try_strptime(month, '%Y-%m') AS DATE) <= DATE '2025-06-01' GROUP BY group_name) c ON gg.group_name = c.group_name
  LEFT JOIN (SELECT group_name, sum(debit) AS s FROM prepay_debits
    WHERE CAST(try_strptime(month, '%Y-%m') AS DATE) < DATE '2025-06-01' GROUP BY group_name) d ON gg.group_name = d.group_name
), pp_e AS (
  SELECT rid, group_name AS k, pi_balance AS b, r, source_file, line_no FROM s4 WHERE group_name IS NOT NULL
), pp_r AS (
  SELECT *, sum(b) OVER (PARTITION BY k ORDER BY r, source_file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM pp_e
), pp_p AS (
  SELECT *, max(run) OVER (PARTITION BY k ORDER BY r, source_file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak FROM pp_r
), pp_a AS (
  SELECT e.rid, e.k, CAST(least(e.b, B.b - (e.run - e.b)) AS DECIMAL(21,2)) AS applied
  FROM pp_p e JOIN (SELECT k, b FROM opening) B ON e.k IS NOT DISTINCT FROM B.k
  WHERE B.b IS NOT NULL AND B.b <> 0 AND (e.peak IS NULL OR e.peak < B.b)
), pp_total AS (
  SELECT k, sum(applied) AS spent FROM pp_a GROUP BY k
), facts AS (
  SELECT s.* REPLACE (
      CASE WHEN a.rid IS NOT NULL THEN CAST(s.balance - a.applied AS DECIMAL(21,2)) ELSE s.balance END AS balance,
      CASE WHEN a.rid IS NOT NULL THEN CAST(s.pi_balance - a.applied AS DECIMAL(21,2)) ELSE s.pi_balance END AS pi_balance),
    a.applied AS group_used,
    CASE WHEN s.group_name IS NOT NULL THEN CAST(o.b - coalesce(t.spent, 0) AS DECIMAL(21,2)) END AS group_balance,
    a.rid IS NOT NULL AS pp_touched, a.applied AS pp_applied
  FROM s4 s LEFT JOIN pp_a a ON s.rid = a.rid LEFT JOIN opening o ON s.group_name = o.k LEFT JOIN pp_total t ON s.group_name = t.k
)
