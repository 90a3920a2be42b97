SELECT Agence, CAST(rank AS INTEGER) AS rank, TransactionID, fraud_risk_score, Amount, TransactionDate FROM (
    SELECT *, row_number() OVER (PARTITION BY Agence ORDER BY fraud_risk_score DESC, Amount DESC NULLS LAST, TransactionID) AS rank
    FROM fact_transactions)
WHERE rank <= 3
