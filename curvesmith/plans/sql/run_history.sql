-- Runs within retention on 2025-12-31: 90 days in production, 7 in development.
SELECT * FROM job_runs
WHERE (environment = 'prod' AND trade_date >= DATE '2025-12-31' - 90 AND trade_date <= DATE '2025-12-31')
   OR (environment = 'dev' AND trade_date >= DATE '2025-12-31' - 7 AND trade_date <= DATE '2025-12-31')
