-- Species-protocol densities after repairing station names, repeated rows and aliquot volumes.
WITH once AS (
  SELECT DISTINCT * REPLACE (upper(trim(site)) AS site) FROM cell_counts
), kept AS (
  SELECT site, col_date, al, total,
         CASE WHEN regexp_full_match(trim(vol), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN TRY_CAST(trim(vol) AS DOUBLE) END AS vol_ml,
         CASE WHEN sp_code = round(sp_code) THEN CAST(TRY_CAST(sp_code AS BIGINT) AS VARCHAR)
              ELSE CAST(sp_code AS VARCHAR) END AS sp_code
  FROM once
  WHERE vol IS NOT NULL AND vol <> '??' AND tot_mag IS NOT NULL AND tot_mag <> '400x' AND al_notes = 0
), votes AS (
  SELECT site, col_date, al, vol_ml, count(*) AS n FROM kept GROUP BY ALL
), aliquots AS (
  SELECT site, col_date, al, first(vol_ml ORDER BY (vol_ml IS NULL), n DESC, vol_ml) AS vol_ml
  FROM votes GROUP BY ALL
), volumes AS (
  SELECT site, col_date, CASE WHEN count(vol_ml) = count(*) THEN sum(vol_ml) END AS volume
  FROM aliquots GROUP BY ALL
), cells AS (
  SELECT site, col_date, sp_code, CASE WHEN count(total) = count(*) THEN sum(total) END AS cells
  FROM kept GROUP BY ALL
)
SELECT c.site, c.col_date, c.sp_code, c.cells, v.volume,
       CASE WHEN c.cells IS NULL OR v.volume IS NULL THEN NULL WHEN v.volume <> 0 THEN c.cells / v.volume
            WHEN c.cells > 0 THEN 'inf'::DOUBLE WHEN c.cells < 0 THEN '-inf'::DOUBLE ELSE 'nan'::DOUBLE END AS density
FROM cells c JOIN volumes v
  ON c.site IS NOT DISTINCT FROM v.site AND c.col_date IS NOT DISTINCT FROM v.col_date
