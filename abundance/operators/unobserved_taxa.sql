-- Lookup codes that no count row carries.
SELECT DISTINCT code AS sp_code, species_description
FROM (
  SELECT CASE WHEN code_for_vlookup = round(code_for_vlookup)
              THEN CAST(TRY_CAST(code_for_vlookup AS BIGINT) AS VARCHAR)
              ELSE CAST(code_for_vlookup AS VARCHAR) END AS code, species_description
  FROM taxa_lookup
) l
WHERE code NOT IN (
  SELECT CASE WHEN sp_code = round(sp_code) THEN CAST(TRY_CAST(sp_code AS BIGINT) AS VARCHAR)
              ELSE CAST(sp_code AS VARCHAR) END
  FROM cell_counts WHERE sp_code IS NOT NULL
)
