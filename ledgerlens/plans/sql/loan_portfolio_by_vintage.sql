SELECT CAST(year(l.StartDate) AS INTEGER) AS start_year, count(*) AS nb_prets, CAST(sum(l.PrincipalAmount) AS DECIMAL(38,2)) AS encours_total,
       CAST(round(100.0 * count(*) FILTER (lower(s.StatusName) LIKE '%default%') / nullif(count(s.StatusName), 0), 2) AS DECIMAL(38,2)) AS default_share_pct,
       CAST(round(100.0 * CAST(coalesce(sum(l.PrincipalAmount) FILTER (lower(s.StatusName) LIKE '%overdue%' OR lower(s.StatusName) LIKE '%default%'), 0) AS DOUBLE)
                  / nullif(CAST(sum(l.PrincipalAmount) FILTER (s.StatusName IS NOT NULL) AS DOUBLE), 0), 2) AS DECIMAL(38,2)) AS npl_ratio_pct
FROM clean_loans l LEFT JOIN loan_statuses s ON s.LoanStatusID = l.LoanStatusID
GROUP BY 1
