SELECT l.CustomerID, c.NomComplet, l.loan_count, l.loan_outstanding, l.npl_amount, c.BalanceTotale
FROM (
    SELECT CustomerID, count(*) AS loan_count, CAST(sum(PrincipalAmount) AS DECIMAL(38,2)) AS loan_outstanding,
           CAST(coalesce(sum(PrincipalAmount) FILTER (lower(StatutPret) LIKE '%overdue%' OR lower(StatutPret) LIKE '%default%'), 0)
                AS DECIMAL(38,2)) AS npl_amount
    FROM fact_loans GROUP BY CustomerID
) l LEFT JOIN customer_360 c ON c.CustomerID = l.CustomerID
