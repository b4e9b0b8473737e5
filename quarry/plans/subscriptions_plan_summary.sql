-- Active, inactive and unknown counts per plan, fee totals and shares.
WITH s AS (
  SELECT plan,
         NULLIF(count(*) FILTER (WHERE active), 0) AS active_n,
         NULLIF(count(*) FILTER (WHERE NOT active), 0) AS inactive_n,
         NULLIF(count(*) FILTER (WHERE active IS NULL), 0) AS unknown_n,
         CAST(sum(monthly_fee) AS DECIMAL(20, 2)) AS fee_total
  FROM subscriptions GROUP BY plan)
SELECT *, CAST(fee_total AS DOUBLE) / NULLIF(CAST(sum(fee_total) OVER () AS DOUBLE), 0) AS share FROM s
