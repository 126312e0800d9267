-- Stored credit quotes dated from 2025-01-01 to 2025-06-30 inclusive.
SELECT * FROM credit_quotes WHERE trade_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
