SELECT * FROM account_landing
