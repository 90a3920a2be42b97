SELECT s.StatusName AS statut_pret, count(*) AS nb_prets,
       CAST(sum(l.PrincipalAmount) AS DECIMAL(38,2)) AS encours_total,
       CAST((2 * 100 * 100 * CAST(sum(l.InterestRate) * 1000000 AS HUGEINT) + 1000000 * count(l.InterestRate))
            // (2 * 1000000 * NULLIF(count(l.InterestRate), 0)) AS DECIMAL(38,0)) * 0.01 AS taux_interet_moyen_pct,
       CAST((2 * 10000 * CAST(count(*) AS HUGEINT) + (SELECT count(*) FROM clean_loans)) // (2 * (SELECT count(*) FROM clean_loans)) AS DECIMAL(38,0)) * 0.01 AS pct_du_portefeuille
FROM clean_loans l JOIN loan_statuses s ON s.LoanStatusID = l.LoanStatusID
GROUP BY 1
