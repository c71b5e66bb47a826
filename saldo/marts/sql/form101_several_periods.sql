-- uses: charted_lines
SELECT * EXCLUDE (section_number, ledger1_account) FROM charted_lines
