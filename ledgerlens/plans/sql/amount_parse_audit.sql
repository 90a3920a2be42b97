SELECT s.source, s.raw_text,
       CAST(CASE WHEN s.source = 'loans.InterestRate' THEN nm.rate ELSE nm.money END AS DECIMAL(18,6)) AS value
FROM (SELECT DISTINCT 'accounts.Balance' AS source, Balance AS raw_text FROM accounts
      UNION SELECT 'loans.PrincipalAmount', PrincipalAmount FROM loans
      UNION SELECT 'loans.InterestRate', InterestRate FROM loans
      UNION SELECT 'bank_transactions.Amount', Amount FROM bank_transactions) s
LEFT JOIN num_map nm ON nm.raw = s.raw_text
WHERE s.raw_text IS NOT NULL
