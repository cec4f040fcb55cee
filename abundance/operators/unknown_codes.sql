-- Observed codes missing from each lookup, with row counts.
WITH seen AS (
  SELECT code, count(*) AS n_rows FROM (
    SELECT CASE WHEN sp_code = round(sp_code) THEN CAST(TRY_CAST(sp_code AS BIGINT) AS VARCHAR)
                ELSE CAST(sp_code AS VARCHAR) END AS code
    FROM cell_counts) t
  WHERE code IS NOT NULL GROUP BY code
), lk AS (
  SELECT 'taxa_lookup' AS lookup, code_for_vlookup AS c FROM taxa_lookup
  UNION ALL SELECT 'taxa_levels', code FROM taxa_levels
  UNION ALL SELECT 'taxa_groups', code FROM taxa_groups
), known AS (
  SELECT DISTINCT lookup,
         CASE WHEN c = round(c) THEN CAST(TRY_CAST(c AS BIGINT) AS VARCHAR)
              ELSE CAST(c AS VARCHAR) END AS code
  FROM lk
)
SELECT l.lookup, s.code AS sp_code, s.n_rows
FROM seen s CROSS JOIN (VALUES ('taxa_lookup'), ('taxa_levels'), ('taxa_groups')) l(lookup)
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.lookup = l.lookup AND k.code = s.code)
