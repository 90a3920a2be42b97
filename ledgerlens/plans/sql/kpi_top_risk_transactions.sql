SELECT CAST(row_number() OVER (ORDER BY fraud_risk_score DESC, Amount DESC NULLS LAST, TransactionID) AS INTEGER) AS rank,
       TransactionID, AccountOriginID, AccountDestinationID, Amount, TransactionDate, fraud_risk_score
FROM scored ORDER BY rank LIMIT 10
