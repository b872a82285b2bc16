-- Whether each enriched 2025-06 line survives the month's nonbillable project rules.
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
)
SELECT x.source_file, x.line_no, x.allocation, x.cluster, ((a.n IS NULL AND p.n IS NULL AND coalesce(x.cluster NOT IN ('ktest', 'kbcn'), true)) OR coalesce(p.ovr, false)) AS passes FROM enr x LEFT JOIN allc a ON lower(x.allocation) = a.n
  LEFT JOIN pair p ON lower(x.allocation) = p.n AND x.cluster IS NOT DISTINCT FROM p.cluster
