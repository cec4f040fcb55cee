-- Examined volume per sample from distinct aliquot volumes (species protocol).
WITH kept AS (
  SELECT site, col_date, al, CASE WHEN regexp_full_match(trim(vol), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(vol) AS DOUBLE) END AS vol_ml,
         CASE WHEN sp_code = round(sp_code) THEN CAST(TRY_CAST(sp_code AS BIGINT) AS VARCHAR) ELSE CAST(sp_code AS VARCHAR) END AS sp_code,
         CASE WHEN total = round(total) THEN TRY_CAST(total AS BIGINT) END AS total_n
  FROM cell_counts
  WHERE vol IS NOT NULL AND vol <> '??' AND tot_mag IS NOT NULL AND tot_mag <> '400x'
    AND al_notes = 0
)
SELECT site, col_date, CASE WHEN count(vol_ml) = count(*) THEN sum(vol_ml) END AS tot_sam_vol,
       count(*) AS n_aliquot_volumes
FROM (SELECT DISTINCT site, col_date, al, vol_ml FROM kept) d
GROUP BY site, col_date
