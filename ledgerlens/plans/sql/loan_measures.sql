SELECT CAST(sum(PrincipalAmount) AS DECIMAL(38,2)) AS loan_outstanding,
       CAST(sum(PrincipalAmount) FILTER (WHERE lower(StatutPret) = 'overdue') AS DECIMAL(38,2)) AS loan_overdue,
       CAST(sum(PrincipalAmount) FILTER (WHERE lower(StatutPret) = 'overdue') AS DOUBLE)
           / NULLIF(CAST(sum(PrincipalAmount) AS DOUBLE), 0) AS npl_ratio,
       avg(CAST(InterestRate AS DOUBLE)) AS avg_interest_rate
FROM fact_loans
