SELECT 'customer_types' AS table_name, 'CustomerTypeID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE CustomerTypeID IS NULL) AS missing_count FROM customer_types
UNION ALL
SELECT 'customer_types' AS table_name, 'TypeName' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE TypeName IS NULL OR TypeName IN (SELECT tok FROM missing_tokens)) AS missing_count FROM customer_types
UNION ALL
SELECT 'account_types' AS table_name, 'AccountTypeID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE AccountTypeID IS NULL) AS missing_count FROM account_types
UNION ALL
SELECT 'account_types' AS table_name, 'TypeName' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE TypeName IS NULL OR TypeName IN (SELECT tok FROM missing_tokens)) AS missing_count FROM account_types
UNION ALL
SELECT 'account_statuses' AS table_name, 'AccountStatusID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE AccountStatusID IS NULL) AS missing_count FROM account_statuses
UNION ALL
SELECT 'account_statuses' AS table_name, 'StatusName' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE StatusName IS NULL OR StatusName IN (SELECT tok FROM missing_tokens)) AS missing_count FROM account_statuses
UNION ALL
SELECT 'loan_statuses' AS table_name, 'LoanStatusID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE LoanStatusID IS NULL) AS missing_count FROM loan_statuses
UNION ALL
SELECT 'loan_statuses' AS table_name, 'StatusName' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE StatusName IS NULL OR StatusName IN (SELECT tok FROM missing_tokens)) AS missing_count FROM loan_statuses
UNION ALL
SELECT 'transaction_types' AS table_name, 'TransactionTypeID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE TransactionTypeID IS NULL) AS missing_count FROM transaction_types
UNION ALL
SELECT 'transaction_types' AS table_name, 'TypeName' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE TypeName IS NULL OR TypeName IN (SELECT tok FROM missing_tokens)) AS missing_count FROM transaction_types
UNION ALL
SELECT 'addresses' AS table_name, 'AddressID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE AddressID IS NULL) AS missing_count FROM addresses
UNION ALL
SELECT 'addresses' AS table_name, 'Street' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE Street IS NULL OR Street IN (SELECT tok FROM missing_tokens)) AS missing_count FROM addresses
UNION ALL
SELECT 'addresses' AS table_name, 'City' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE City IS NULL OR City IN (SELECT tok FROM missing_tokens)) AS missing_count FROM addresses
UNION ALL
SELECT 'addresses' AS table_name, 'Country' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE Country IS NULL OR Country IN (SELECT tok FROM missing_tokens)) AS missing_count FROM addresses
UNION ALL
SELECT 'addresses' AS table_name, 'SourceLine' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE SourceLine IS NULL) AS missing_count FROM addresses
UNION ALL
SELECT 'branches' AS table_name, 'BranchID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE BranchID IS NULL) AS missing_count FROM branches
UNION ALL
SELECT 'branches' AS table_name, 'BranchName' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE BranchName IS NULL OR BranchName IN (SELECT tok FROM missing_tokens)) AS missing_count FROM branches
UNION ALL
SELECT 'branches' AS table_name, 'AddressID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE AddressID IS NULL) AS missing_count FROM branches
UNION ALL
SELECT 'customers' AS table_name, 'CustomerID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE CustomerID IS NULL) AS missing_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'FirstName' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE FirstName IS NULL OR FirstName IN (SELECT tok FROM missing_tokens)) AS missing_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'LastName' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE LastName IS NULL OR LastName IN (SELECT tok FROM missing_tokens)) AS missing_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'DateOfBirth' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE DateOfBirth IS NULL OR DateOfBirth IN (SELECT tok FROM missing_tokens)) AS missing_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'AddressID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE AddressID IS NULL) AS missing_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'CustomerTypeID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE CustomerTypeID IS NULL) AS missing_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'SourceLine' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE SourceLine IS NULL) AS missing_count FROM customers
UNION ALL
SELECT 'accounts' AS table_name, 'AccountID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE AccountID IS NULL) AS missing_count FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'CustomerID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE CustomerID IS NULL) AS missing_count FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'AccountTypeID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE AccountTypeID IS NULL) AS missing_count FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'AccountStatusID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE AccountStatusID IS NULL) AS missing_count FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'Balance' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE Balance IS NULL OR Balance IN (SELECT tok FROM missing_tokens)) AS missing_count FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'OpeningDate' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE OpeningDate IS NULL OR OpeningDate IN (SELECT tok FROM missing_tokens)) AS missing_count FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'SourceLine' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE SourceLine IS NULL) AS missing_count FROM accounts
UNION ALL
SELECT 'loans' AS table_name, 'LoanID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE LoanID IS NULL) AS missing_count FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'AccountID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE AccountID IS NULL) AS missing_count FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'LoanStatusID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE LoanStatusID IS NULL) AS missing_count FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'PrincipalAmount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE PrincipalAmount IS NULL OR PrincipalAmount IN (SELECT tok FROM missing_tokens)) AS missing_count FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'InterestRate' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE InterestRate IS NULL OR InterestRate IN (SELECT tok FROM missing_tokens)) AS missing_count FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'StartDate' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE StartDate IS NULL OR StartDate IN (SELECT tok FROM missing_tokens)) AS missing_count FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'EstimatedEndDate' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE EstimatedEndDate IS NULL OR EstimatedEndDate IN (SELECT tok FROM missing_tokens)) AS missing_count FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'SourceLine' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE SourceLine IS NULL) AS missing_count FROM loans
UNION ALL
SELECT 'bank_transactions' AS table_name, 'TransactionID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE TransactionID IS NULL) AS missing_count FROM bank_transactions
UNION ALL
SELECT 'bank_transactions' AS table_name, 'AccountOriginID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE AccountOriginID IS NULL) AS missing_count FROM bank_transactions
UNION ALL
SELECT 'bank_transactions' AS table_name, 'AccountDestinationID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE AccountDestinationID IS NULL) AS missing_count FROM bank_transactions
UNION ALL
SELECT 'bank_transactions' AS table_name, 'TransactionTypeID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE TransactionTypeID IS NULL) AS missing_count FROM bank_transactions
UNION ALL
SELECT 'bank_transactions' AS table_name, 'Amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE Amount IS NULL OR Amount IN (SELECT tok FROM missing_tokens)) AS missing_count FROM bank_transactions
UNION ALL
SELECT 'bank_transactions' AS table_name, 'TransactionDate' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE TransactionDate IS NULL OR TransactionDate IN (SELECT tok FROM missing_tokens)) AS missing_count FROM bank_transactions
UNION ALL
SELECT 'bank_transactions' AS table_name, 'BranchID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE BranchID IS NULL) AS missing_count FROM bank_transactions
UNION ALL
SELECT 'bank_transactions' AS table_name, 'Description' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE Description IS NULL OR Description IN (SELECT tok FROM missing_tokens)) AS missing_count FROM bank_transactions
UNION ALL
SELECT 'bank_transactions' AS table_name, 'SourceLine' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE SourceLine IS NULL) AS missing_count FROM bank_transactions
