-- Rating group of each credit quote by exact grade text.
SELECT quote_id, rating,
       CASE WHEN rating IN ('AAA', 'AA+', 'AA', 'AA-') THEN 'AA+'
            WHEN rating IN ('A+', 'A', 'A-') THEN 'A'
            WHEN rating IN ('BBB+', 'BBB', 'BBB-') THEN 'BBB'
            ELSE 'Other' END AS rating_group
FROM credit_quotes
