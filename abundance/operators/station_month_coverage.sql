-- Sampled-month span per station and the months in it without a sample.
SELECT site, first_month, last_month, n_months,
       CAST(datediff('month', first_month, last_month) + 1 - n_months AS BIGINT) AS n_missing,
       n_samples
FROM (
  SELECT site, min(date_trunc('month', col_date))::DATE AS first_month,
         max(date_trunc('month', col_date))::DATE AS last_month,
         count(DISTINCT date_trunc('month', col_date)) AS n_months,
         count(DISTINCT col_date) AS n_samples
  FROM cell_counts
  WHERE site IS NOT NULL AND col_date IS NOT NULL
  GROUP BY site
) s
