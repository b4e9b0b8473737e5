-- The copy holds exactly the source rows.
SELECT * FROM subscriptions
