SELECT * FROM counterparty JOIN address ON legal_address_id = address_id
