-- Time-bound nonbillable rules in force in 2025-06.
WITH RECURSIVE rr AS (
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
SELECT DISTINCT name, cluster FROM rules WHERE timed
