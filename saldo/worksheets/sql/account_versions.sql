SELECT * FROM md_account_d
