SELECT s.source, s.raw_text, dm.parsed
FROM (SELECT DISTINCT 'customers.DateOfBirth' AS source, DateOfBirth AS raw_text FROM customers
      UNION SELECT 'accounts.OpeningDate', OpeningDate FROM accounts
      UNION SELECT 'loans.StartDate', StartDate FROM loans
      UNION SELECT 'loans.EstimatedEndDate', EstimatedEndDate FROM loans
      UNION SELECT 'bank_transactions.TransactionDate', TransactionDate FROM bank_transactions) s
LEFT JOIN date_map dm ON dm.raw = s.raw_text
WHERE s.raw_text IS NOT NULL
