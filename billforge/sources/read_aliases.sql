-- Canonical PI names and aliases: stripped lines split on commas; a repeated
-- canonical keeps its last line's aliases and its first line number.
WITH parts AS (
  SELECT line_no, string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ',') AS f FROM pi_aliases
), per AS (
  SELECT f[1] AS canonical, min(line_no) AS first_line, arg_max(f[2:], line_no) AS aliases
  FROM parts GROUP BY f[1]
)
SELECT canonical, first_line, CAST(p.pos AS INTEGER) AS pos, aliases[p.pos] AS alias
FROM per, LATERAL (SELECT unnest(range(1, len(aliases) + 1)) AS pos) p
