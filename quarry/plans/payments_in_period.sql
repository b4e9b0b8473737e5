-- Payments dated inside 2023, both ends included; rows unchanged.
SELECT * FROM tax_payments
WHERE payment_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
