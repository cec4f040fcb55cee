-- Codes listed in more than one row of a lookup.
WITH rows AS (
  SELECT 'taxa_lookup' AS lookup, code_for_vlookup AS c,
         to_json(struct_pack(code_for_vlookup, species_description, general_species_cat,
                             general_species_desc, hi_lvl_cat, hi_lvl_desc)) AS full_row
  FROM taxa_lookup
  UNION ALL
  SELECT 'taxa_levels', code, to_json(struct_pack(code, species_description, hi_lvl_cat, hi_lvl_desc))
  FROM taxa_levels
  UNION ALL
  SELECT 'taxa_groups', code, to_json(struct_pack(code, species_description, "group", notes))
  FROM taxa_groups
)
SELECT lookup,
       CASE WHEN c = round(c) THEN CAST(TRY_CAST(c AS BIGINT) AS VARCHAR)
            ELSE CAST(c AS VARCHAR) END AS sp_code,
       count(*) AS n_rows, count(DISTINCT full_row) AS n_variants
FROM rows
GROUP BY ALL
HAVING count(*) > 1
