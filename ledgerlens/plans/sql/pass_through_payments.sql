SELECT p.TransactionID, p.AccountOriginID, p.AccountDestinationID AS AccountID, p.Amount, p.TransactionDate,
       count(*) AS sent_count, CAST(sum(s.Amount) AS DECIMAL(38,2)) AS sent_amount
FROM clean_transactions p JOIN clean_transactions s
  ON s.AccountOriginID = p.AccountDestinationID AND s.TransactionDate > p.TransactionDate
 AND s.TransactionDate <= p.TransactionDate + INTERVAL 24 HOUR
WHERE p.Amount > 0 AND p.AccountOriginID <> p.AccountDestinationID AND s.Amount > 0 AND s.AccountOriginID <> s.AccountDestinationID
GROUP BY ALL
HAVING sum(s.Amount) >= 0.9 * p.Amount
