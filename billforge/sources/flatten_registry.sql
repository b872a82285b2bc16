-- One current registry record per (allocation_id, cluster): usable records only,
-- legacy cluster names mapped, the latest export position winning.
WITH usable AS (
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
)
SELECT allocation_id, cluster, allocation_name, pi, institution_code, is_course
FROM usable
QUALIFY row_number() OVER (PARTITION BY allocation_id, cluster ORDER BY export_pos DESC) = 1
