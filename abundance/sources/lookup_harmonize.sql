-- The three lookups in one layout keyed by code text.
SELECT 'taxa_lookup' AS source,
       CASE WHEN code_for_vlookup = round(code_for_vlookup)
            THEN CAST(TRY_CAST(code_for_vlookup AS BIGINT) AS VARCHAR)
            ELSE CAST(code_for_vlookup AS VARCHAR) END AS sp_code,
       species_description,
       CASE WHEN general_species_cat = round(general_species_cat)
            THEN CAST(TRY_CAST(general_species_cat AS BIGINT) AS VARCHAR)
            ELSE CAST(general_species_cat AS VARCHAR) END AS genus_code,
       general_species_desc AS genus_desc,
       CASE WHEN hi_lvl_cat = round(hi_lvl_cat) THEN CAST(TRY_CAST(hi_lvl_cat AS BIGINT) AS VARCHAR)
            ELSE CAST(hi_lvl_cat AS VARCHAR) END AS hi_lvl_code,
       hi_lvl_desc, CAST(NULL AS VARCHAR) AS "group"
FROM taxa_lookup
UNION ALL
SELECT 'taxa_levels',
       CASE WHEN code = round(code) THEN CAST(TRY_CAST(code AS BIGINT) AS VARCHAR)
            ELSE CAST(code AS VARCHAR) END,
       species_description, NULL, NULL,
       CASE WHEN hi_lvl_cat = round(hi_lvl_cat) THEN CAST(TRY_CAST(hi_lvl_cat AS BIGINT) AS VARCHAR)
            ELSE CAST(hi_lvl_cat AS VARCHAR) END,
       hi_lvl_desc, NULL
FROM taxa_levels
UNION ALL
SELECT 'taxa_groups',
       CASE WHEN code = round(code) THEN CAST(TRY_CAST(code AS BIGINT) AS VARCHAR)
            ELSE CAST(code AS VARCHAR) END,
       species_description, NULL, NULL, NULL, NULL, "group"
FROM taxa_groups
