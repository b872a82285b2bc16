-- Legacy cluster names mapped for the 2025-06 lines.
SELECT source_file, line_no, cluster AS raw_cluster,
  CASE cluster WHEN 'LEGACY-VM' THEN 'vmcloud' WHEN 'LEGACY-K8S' THEN 'kprod'
    WHEN 'LEGACY-K8S-EDU' THEN 'kedu' ELSE cluster END AS cluster
FROM usage_lines WHERE feed_month = '2025-06'
