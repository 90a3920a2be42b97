SELECT b.BranchName AS Agence, count(*) AS NbTransactions, CAST(sum(s.is_suspected_fraud) AS BIGINT) AS NbSuspectes,
       CAST((2 * 100 * CAST(sum(s.fraud_risk_score) AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01 AS ScoreRisqueMoyen,
       CAST(coalesce(sum(CASE WHEN s.is_suspected_fraud = 1 THEN s.Amount END), 0) AS DECIMAL(38,2)) AS MontantSuspectTotal
FROM scored s JOIN clean_branches b ON b.BranchID = s.BranchID
GROUP BY b.BranchName
