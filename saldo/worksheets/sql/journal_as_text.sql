-- uses: exact_journal
SELECT COLUMNS(*)::VARCHAR FROM exact_journal
