-- ACT/360 accrual factor from start to maturity of each rate instrument.
SELECT quote_id, start_date, maturity_date, (maturity_date - start_date) / 360e0 AS day_count_factor FROM ir_quotes
