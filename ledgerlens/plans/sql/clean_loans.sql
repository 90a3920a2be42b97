SELECT * FROM clean_loans
