-- Five-term quality screen.
SELECT site, col_date, al, vol, tot_mag, sp_code, total, al_notes, qaqc
FROM cell_counts
WHERE col_date >= DATE '2019-01-01' AND lower(tot_mag) <> '400x' AND al_notes = 0 AND qaqc = 0
  AND (CASE WHEN sp_code = round(sp_code) THEN CAST(TRY_CAST(sp_code AS BIGINT) AS VARCHAR)
            ELSE CAST(sp_code AS VARCHAR) END) < '4000'
