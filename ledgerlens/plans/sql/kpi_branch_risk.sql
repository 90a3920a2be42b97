SELECT b.BranchName,
       CAST((2 * 100 * CAST(sum(s.fraud_risk_score) AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01 AS score_risque_moyen,
       CAST(sum(s.is_suspected_fraud) AS BIGINT) AS nb_suspectes
FROM scored s JOIN clean_branches b ON b.BranchID = s.BranchID
GROUP BY 1
