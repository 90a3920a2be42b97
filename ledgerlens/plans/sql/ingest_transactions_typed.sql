SELECT t.TransactionID, t.AccountOriginID, t.AccountDestinationID, t.TransactionTypeID,
       nm.money AS Amount, dm.parsed AS TransactionDate, t.BranchID, tm.cleaned AS Description, t.SourceLine,
       (t.Amount IS NOT NULL AND t.Amount NOT IN (SELECT tok FROM missing_tokens) AND nm.money IS NULL) AS amount_invalid,
       (t.TransactionDate IS NOT NULL AND t.TransactionDate NOT IN (SELECT tok FROM missing_tokens) AND dm.parsed IS NULL) AS date_invalid
FROM bank_transactions t
LEFT JOIN num_map nm ON nm.raw = t.Amount
LEFT JOIN date_map dm ON dm.raw = t.TransactionDate
LEFT JOIN text_map tm ON tm.raw = t.Description
