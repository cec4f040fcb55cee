-- The current sheet typed, with a validity flag per row.
WITH t AS (
  SELECT site, col_date, al AS al_raw, total AS total_raw, qaqc AS qaqc_raw,
         CASE WHEN al = round(al) THEN TRY_CAST(al AS BIGINT) END AS al,
         CASE WHEN regexp_full_match(trim(vol), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN TRY_CAST(trim(vol) AS DOUBLE) END AS vol_ml,
         lower(trim(tot_mag)) AS tot_mag,
         CASE WHEN sp_code = round(sp_code) THEN CAST(TRY_CAST(sp_code AS BIGINT) AS VARCHAR)
              ELSE CAST(sp_code AS VARCHAR) END AS sp_code,
         CASE WHEN total = round(total) THEN TRY_CAST(total AS BIGINT) END AS total,
         CASE WHEN al_notes = round(al_notes) THEN TRY_CAST(al_notes AS BIGINT) END AS al_notes,
         CASE WHEN qaqc = round(qaqc) THEN TRY_CAST(qaqc AS BIGINT) END AS qaqc,
         id_date, set_date, ent_date
  FROM cell_counts
)
SELECT site, col_date, al, vol_ml, tot_mag, sp_code, total, al_notes, qaqc, id_date, set_date,
       ent_date,
       coalesce(site IS NOT NULL AND col_date IS NOT NULL AND sp_code IS NOT NULL
                AND al IS NOT NULL AND al_notes IS NOT NULL AND vol_ml IS NOT NULL
                AND (total_raw IS NULL OR total IS NOT NULL)
                AND (qaqc_raw IS NULL OR qaqc IS NOT NULL), false) AS valid
FROM t
