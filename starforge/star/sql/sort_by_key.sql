SELECT * FROM counterparty ORDER BY counterparty_id NULLS LAST
