-- Rows whose code text sorts before '4000'.
SELECT site, col_date, al, vol, tot_mag, sp_code, total, al_notes, qaqc
FROM cell_counts
WHERE (CASE WHEN sp_code = round(sp_code) THEN CAST(TRY_CAST(sp_code AS BIGINT) AS VARCHAR)
            ELSE CAST(sp_code AS VARCHAR) END) < '4000'
