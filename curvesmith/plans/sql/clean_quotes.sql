-- Credit quotes without fully identical rows.
SELECT DISTINCT * FROM credit_quotes
