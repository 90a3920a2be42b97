SELECT CAST((2 * 10000 * CAST(coalesce(bad, 0) * 100 AS HUGEINT) + CAST(total * 100 AS HUGEINT))
            // (2 * NULLIF(CAST(total * 100 AS HUGEINT), 0)) AS DECIMAL(38,0)) * 0.01 AS npl_ratio_pct
FROM (SELECT sum(CASE WHEN lower(s.StatusName) LIKE '%overdue%' OR lower(s.StatusName) LIKE '%default%' THEN l.PrincipalAmount END) AS bad,
             sum(l.PrincipalAmount) AS total
      FROM clean_loans l JOIN loan_statuses s ON s.LoanStatusID = l.LoanStatusID)
