-- Missing values per required credit-quote column.
SELECT 'not_null' AS rule, column_name, violations, violations = 0 AS passed FROM (
  SELECT 'trade_date' AS column_name, count_if(trade_date IS NULL) AS violations FROM credit_quotes
  UNION ALL SELECT 'tenor', count_if(tenor IS NULL) FROM credit_quotes
  UNION ALL SELECT 'issuer', count_if(issuer IS NULL) FROM credit_quotes
  UNION ALL SELECT 'rating', count_if(rating IS NULL) FROM credit_quotes
  UNION ALL SELECT 'spread', count_if(spread IS NULL) FROM credit_quotes
  UNION ALL SELECT 'source', count_if(source IS NULL) FROM credit_quotes
)
