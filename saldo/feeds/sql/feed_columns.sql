-- The columns of each feed's target, in order, with the rules that a load enforces.
SELECT feed, place, col[1] AS column_name, col[2] AS kind, col[3] AS required, col[4] AS max_length
FROM (VALUES
    ('ft_balance_f', [
        ('on_date', 'date', true, NULL), ('account_rk', 'bigint', true, NULL),
        ('currency_rk', 'bigint', false, NULL), ('balance_out', 'double', false, NULL)]),
    ('ft_posting_f', [
        ('oper_date', 'date', true, NULL), ('credit_account_rk', 'bigint', true, NULL),
        ('debet_account_rk', 'bigint', true, NULL), ('credit_amount', 'double', false, NULL),
        ('debet_amount', 'double', false, NULL)]),
    ('md_account_d', [
        ('data_actual_date', 'date', true, NULL), ('data_actual_end_date', 'date', true, NULL),
        ('account_rk', 'bigint', true, NULL), ('account_number', 'text', true, 20),
        ('char_type', 'text', true, 1), ('currency_rk', 'bigint', true, NULL),
        ('currency_code', 'text', true, 3)]),
    ('md_currency_d', [
        ('currency_rk', 'bigint', true, NULL), ('data_actual_date', 'date', true, NULL),
        ('data_actual_end_date', 'date', false, NULL), ('currency_code', 'clipped', false, 3),
        ('code_iso_char', 'clipped', false, 3)]),
    ('md_exchange_rate_d', [
        ('data_actual_date', 'date', true, NULL), ('data_actual_end_date', 'date', false, NULL),
        ('currency_rk', 'bigint', true, NULL), ('reduced_cource', 'double', false, NULL),
        ('code_iso_num', 'text', false, 3)]),
    ('md_ledger_account_s', [
        ('chapter', 'text', false, 16), ('chapter_name', 'text', false, 255),
        ('section_number', 'int', false, NULL), ('section_name', 'text', false, 255),
        ('subsection_name', 'text', false, 255), ('ledger1_account', 'int', false, NULL),
        ('ledger1_account_name', 'text', false, 153), ('ledger_account', 'int', true, NULL),
        ('ledger_account_name', 'text', false, 255), ('characteristic', 'text', false, 1),
        ('start_date', 'date', true, NULL), ('end_date', 'date', false, NULL)])
) AS targets(feed, cols), unnest(cols) WITH ORDINALITY AS listed(col, place)
