SELECT b.BranchName, count(*) AS nb_transactions,
       CAST(sum(t.Amount) AS DECIMAL(38,2)) AS montant_total,
       CAST(sign(sum(t.Amount)) * ((2 * abs(CAST(sum(t.Amount) * 100 AS HUGEINT)) + count(t.Amount)) // (2 * NULLIF(count(t.Amount), 0))) AS DECIMAL(38,0)) * 0.01 AS montant_moyen
FROM clean_transactions t JOIN clean_branches b ON b.BranchID = t.BranchID
GROUP BY 1
