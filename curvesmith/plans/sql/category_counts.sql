-- Frequency of every exact value of rating, tenor and source in the credit quotes.
SELECT 'rating' AS column_name, rating AS value, count(*) AS count FROM credit_quotes GROUP BY rating
UNION ALL SELECT 'tenor', tenor, count(*) FROM credit_quotes GROUP BY tenor
UNION ALL SELECT 'source', source, count(*) FROM credit_quotes GROUP BY source
