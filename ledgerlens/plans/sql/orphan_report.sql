SELECT 'branches.AddressID' AS child, 'addresses.AddressID' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE AddressID IS NULL) AS null_refs,
       count(*) FILTER (WHERE AddressID IS NULL OR AddressID NOT IN (SELECT AddressID FROM clean_addresses)) AS orphan_refs
FROM clean_branches
UNION ALL
SELECT 'customers.AddressID', 'addresses.AddressID', count(*), count(*) FILTER (WHERE AddressID IS NULL),
       count(*) FILTER (WHERE AddressID IS NULL OR AddressID NOT IN (SELECT AddressID FROM clean_addresses))
FROM clean_customers
UNION ALL
SELECT 'customers.CustomerTypeID', 'customer_types.CustomerTypeID', count(*), count(*) FILTER (WHERE CustomerTypeID IS NULL),
       count(*) FILTER (WHERE CustomerTypeID IS NULL OR CustomerTypeID NOT IN (SELECT CustomerTypeID FROM customer_types))
FROM clean_customers
UNION ALL
SELECT 'accounts.CustomerID', 'customers.CustomerID', count(*), count(*) FILTER (WHERE CustomerID IS NULL),
       count(*) FILTER (WHERE CustomerID IS NULL OR CustomerID NOT IN (SELECT CustomerID FROM clean_customers))
FROM clean_accounts
UNION ALL
SELECT 'accounts.AccountTypeID', 'account_types.AccountTypeID', count(*), count(*) FILTER (WHERE AccountTypeID IS NULL),
       count(*) FILTER (WHERE AccountTypeID IS NULL OR AccountTypeID NOT IN (SELECT AccountTypeID FROM account_types))
FROM clean_accounts
UNION ALL
SELECT 'accounts.AccountStatusID', 'account_statuses.AccountStatusID', count(*), count(*) FILTER (WHERE AccountStatusID IS NULL),
       count(*) FILTER (WHERE AccountStatusID IS NULL OR AccountStatusID NOT IN (SELECT AccountStatusID FROM account_statuses))
FROM clean_accounts
UNION ALL
SELECT 'loans.AccountID', 'accounts.AccountID', count(*), count(*) FILTER (WHERE AccountID IS NULL),
       count(*) FILTER (WHERE AccountID IS NULL OR AccountID NOT IN (SELECT AccountID FROM clean_accounts))
FROM clean_loans
UNION ALL
SELECT 'loans.LoanStatusID', 'loan_statuses.LoanStatusID', count(*), count(*) FILTER (WHERE LoanStatusID IS NULL),
       count(*) FILTER (WHERE LoanStatusID IS NULL OR LoanStatusID NOT IN (SELECT LoanStatusID FROM loan_statuses))
FROM clean_loans
UNION ALL
SELECT 'bank_transactions.AccountOriginID', 'accounts.AccountID', count(*), count(*) FILTER (WHERE AccountOriginID IS NULL),
       count(*) FILTER (WHERE AccountOriginID IS NULL OR AccountOriginID NOT IN (SELECT AccountID FROM clean_accounts))
FROM clean_transactions
UNION ALL
SELECT 'bank_transactions.AccountDestinationID', 'accounts.AccountID', count(*), count(*) FILTER (WHERE AccountDestinationID IS NULL),
       count(*) FILTER (WHERE AccountDestinationID IS NULL OR AccountDestinationID NOT IN (SELECT AccountID FROM clean_accounts))
FROM clean_transactions
UNION ALL
SELECT 'bank_transactions.TransactionTypeID', 'transaction_types.TransactionTypeID', count(*), count(*) FILTER (WHERE TransactionTypeID IS NULL),
       count(*) FILTER (WHERE TransactionTypeID IS NULL OR TransactionTypeID NOT IN (SELECT TransactionTypeID FROM transaction_types))
FROM clean_transactions
UNION ALL
SELECT 'bank_transactions.BranchID', 'branches.BranchID', count(*), count(*) FILTER (WHERE BranchID IS NULL),
       count(*) FILTER (WHERE BranchID IS NULL OR BranchID NOT IN (SELECT BranchID FROM clean_branches WHERE BranchID IS NOT NULL))
FROM clean_transactions
