SELECT * FROM fact_loans
