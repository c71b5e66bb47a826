-- uses: counted_legs
SELECT oper_date, side, account_rk, other_account_rk, ledger_account, currency_rk, amount, rate,
       amount_rub
FROM counted_legs
