-- Distinct raw values of volume and magnification with row counts.
SELECT 'vol' AS column_name, vol AS value, count(*) AS n_rows FROM cell_counts GROUP BY vol
UNION ALL
SELECT 'tot_mag', tot_mag, count(*) FROM cell_counts GROUP BY tot_mag
