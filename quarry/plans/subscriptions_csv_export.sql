-- The export's lines: the header, then one comma-separated line per row.
SELECT 'subscription_id,plan,monthly_fee,started_on,active' AS line
UNION ALL
SELECT concat_ws(',',
  coalesce(CAST(subscription_id AS VARCHAR), '\N'),
  CASE WHEN plan IS NULL THEN '\N'
       WHEN plan = '' OR contains(plan, ',') OR contains(plan, '"') OR contains(plan, chr(10))
            OR contains(plan, chr(13)) OR starts_with(plan, ' ') OR ends_with(plan, ' ')
       THEN '"' || replace(plan, '"', '""') || '"'
       ELSE plan END,
  coalesce(CAST(monthly_fee AS VARCHAR), '\N'),
  coalesce(strftime(started_on, '%Y-%m-%d'), '\N'),
  coalesce(CAST(active AS VARCHAR), '\N'))
FROM subscriptions
