-- Yearly mean density per station and high-level category over both sheets.
-- uses: legacy_sheet_landing
WITH record AS (
  SELECT site, col_date, al,
         CASE WHEN regexp_full_match(trim(vol), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN TRY_CAST(trim(vol) AS DOUBLE) END AS vol_ml,
         lower(trim(tot_mag)) AS tot_mag,
         CASE WHEN sp_code = round(sp_code) THEN CAST(TRY_CAST(sp_code AS BIGINT) AS VARCHAR)
              ELSE CAST(sp_code AS VARCHAR) END AS sp_code, total, al_notes
  FROM cell_counts
  UNION ALL
  SELECT site, col_date, al, vol, tot_mag, sp_code, total, al_notes FROM legacy_sheet_landing
), kept AS (
  SELECT * FROM record
  WHERE site IS NOT NULL AND col_date IS NOT NULL AND vol_ml IS NOT NULL AND al_notes = 0 AND tot_mag <> '400x'
), categories AS (
  SELECT DISTINCT CAST(CAST(code AS BIGINT) AS VARCHAR) AS sp_code, CAST(CAST(hi_lvl_cat AS BIGINT) AS VARCHAR) AS hi_lvl_code
  FROM taxa_levels
), volumes AS (
  SELECT site, col_date, sum(vol_ml) AS volume
  FROM (SELECT DISTINCT site, col_date, al, vol_ml FROM kept) GROUP BY ALL
), cells AS (
  SELECT site, col_date, hi_lvl_code, CASE WHEN count(total) = count(*) THEN sum(total) END AS cells
  FROM kept LEFT JOIN categories USING (sp_code) GROUP BY ALL
), keys AS (
  SELECT DISTINCT site, year(col_date) AS year, hi_lvl_code FROM cells
), grid AS (
  SELECT k.site, k.year, k.hi_lvl_code, v.volume, c.site IS NULL AS absent, c.cells
  FROM keys k JOIN volumes v ON k.site = v.site AND k.year = year(v.col_date)
  LEFT JOIN cells c ON c.site = v.site AND c.col_date = v.col_date AND c.hi_lvl_code IS NOT DISTINCT FROM k.hi_lvl_code
), densities AS (
  SELECT site, year, hi_lvl_code,
         CASE WHEN absent THEN 0 WHEN cells IS NULL THEN NULL WHEN volume <> 0 THEN cells / volume
              WHEN cells > 0 THEN 'inf'::DOUBLE WHEN cells < 0 THEN '-inf'::DOUBLE END AS density
  FROM grid
)
SELECT site, CAST(year AS INTEGER) AS year, hi_lvl_code, count(*) AS n_samples,
       coalesce(avg(density), 'nan'::DOUBLE) AS mean_density
FROM densities GROUP BY site, year, hi_lvl_code
