SELECT b.TransactionID, d.AccountOriginID, d.TransactionDate, b.rows_in_hour
FROM burst_counts b JOIN dated_tx d USING (TransactionID)
WHERE b.rows_in_hour > 5
