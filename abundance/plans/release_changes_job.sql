-- Densities added or revised by rows entered in 2020.
WITH before AS (
  WITH kept AS (
    SELECT site, col_date, al,
           CASE WHEN regexp_full_match(trim(vol), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN TRY_CAST(trim(vol) AS DOUBLE) END AS vol_ml,
           CASE WHEN sp_code = round(sp_code) THEN CAST(TRY_CAST(sp_code AS BIGINT) AS VARCHAR)
                ELSE CAST(sp_code AS VARCHAR) END AS sp_code,
           total
    FROM cell_counts
    WHERE vol IS NOT NULL AND vol <> '??' AND tot_mag IS NOT NULL AND tot_mag <> '400x'
      AND al_notes = 0 AND ent_date <= DATE '2019-12-31'
  ), vols AS (
    SELECT site, col_date,
           CASE WHEN count(vol_ml) = count(*) THEN sum(vol_ml) END AS tot_sam_vol
    FROM (SELECT DISTINCT site, col_date, al, vol_ml FROM kept) d
    GROUP BY site, col_date
  ), cnts AS (
    SELECT site, col_date, sp_code,
           CASE WHEN count(total) = count(*) THEN sum(total) END AS sp_counts_sample
    FROM kept
    GROUP BY site, col_date, sp_code
  )
  SELECT c.site, c.col_date, c.sp_code, c.sp_counts_sample,
         coalesce(c.site, 'NA') || coalesce(CAST(c.col_date AS VARCHAR), 'NA') AS sitedate,
         v.tot_sam_vol,
         CASE WHEN c.sp_counts_sample IS NULL OR v.tot_sam_vol IS NULL THEN NULL
              WHEN v.tot_sam_vol <> 0 THEN c.sp_counts_sample / v.tot_sam_vol
              WHEN c.sp_counts_sample = 0 THEN 'nan'::DOUBLE
              WHEN c.sp_counts_sample > 0 THEN 'inf'::DOUBLE
              ELSE '-inf'::DOUBLE END AS density,
         CAST(year(c.col_date) AS INTEGER) AS year,
         strftime(c.col_date, '%b') AS month,
         coalesce(CAST(year(c.col_date) AS VARCHAR), 'NA') || '-'
           || coalesce(strftime(c.col_date, '%b'), 'NA') AS ym,
         coalesce(c.sp_code, 'NA') || '_' || coalesce(CAST(c.col_date AS VARCHAR), 'NA') || '_'
           || coalesce(c.site, 'NA') AS ID
  FROM cnts c
  LEFT JOIN vols v
    ON c.site IS NOT DISTINCT FROM v.site AND c.col_date IS NOT DISTINCT FROM v.col_date
), after AS (
  WITH kept AS (
    SELECT site, col_date, al,
           CASE WHEN regexp_full_match(trim(vol), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN TRY_CAST(trim(vol) AS DOUBLE) END AS vol_ml,
           CASE WHEN sp_code = round(sp_code) THEN CAST(TRY_CAST(sp_code AS BIGINT) AS VARCHAR)
                ELSE CAST(sp_code AS VARCHAR) END AS sp_code,
           total
    FROM cell_counts
    WHERE vol IS NOT NULL AND vol <> '??' AND tot_mag IS NOT NULL AND tot_mag <> '400x'
      AND al_notes = 0 AND ent_date <= DATE '2020-12-31'
  ), vols AS (
    SELECT site, col_date,
           CASE WHEN count(vol_ml) = count(*) THEN sum(vol_ml) END AS tot_sam_vol
    FROM (SELECT DISTINCT site, col_date, al, vol_ml FROM kept) d
    GROUP BY site, col_date
  ), cnts AS (
    SELECT site, col_date, sp_code,
           CASE WHEN count(total) = count(*) THEN sum(total) END AS sp_counts_sample
    FROM kept
    GROUP BY site, col_date, sp_code
  )
  SELECT c.site, c.col_date, c.sp_code, c.sp_counts_sample,
         coalesce(c.site, 'NA') || coalesce(CAST(c.col_date AS VARCHAR), 'NA') AS sitedate,
         v.tot_sam_vol,
         CASE WHEN c.sp_counts_sample IS NULL OR v.tot_sam_vol IS NULL THEN NULL
              WHEN v.tot_sam_vol <> 0 THEN c.sp_counts_sample / v.tot_sam_vol
              WHEN c.sp_counts_sample = 0 THEN 'nan'::DOUBLE
              WHEN c.sp_counts_sample > 0 THEN 'inf'::DOUBLE
              ELSE '-inf'::DOUBLE END AS density,
         CAST(year(c.col_date) AS INTEGER) AS year,
         strftime(c.col_date, '%b') AS month,
         coalesce(CAST(year(c.col_date) AS VARCHAR), 'NA') || '-'
           || coalesce(strftime(c.col_date, '%b'), 'NA') AS ym,
         coalesce(c.sp_code, 'NA') || '_' || coalesce(CAST(c.col_date AS VARCHAR), 'NA') || '_'
           || coalesce(c.site, 'NA') AS ID
  FROM cnts c
  LEFT JOIN vols v
    ON c.site IS NOT DISTINCT FROM v.site AND c.col_date IS NOT DISTINCT FROM v.col_date
)
SELECT a.site, a.col_date, a.sp_code, CASE WHEN b.ID IS NULL THEN 'added' ELSE 'revised' END AS change,
       b.density AS density_before, a.density AS density_after
FROM after a LEFT JOIN before b
  ON a.site IS NOT DISTINCT FROM b.site AND a.col_date IS NOT DISTINCT FROM b.col_date
 AND a.sp_code IS NOT DISTINCT FROM b.sp_code
WHERE b.ID IS NULL
   OR (a.sp_counts_sample IS DISTINCT FROM b.sp_counts_sample
       AND coalesce(abs(a.sp_counts_sample - b.sp_counts_sample) > 1e-9 * abs(a.sp_counts_sample), true))
   OR (a.tot_sam_vol IS DISTINCT FROM b.tot_sam_vol
       AND coalesce(abs(a.tot_sam_vol - b.tot_sam_vol) > 1e-9 * abs(a.tot_sam_vol), true))
