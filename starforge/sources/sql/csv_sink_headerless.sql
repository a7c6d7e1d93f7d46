SELECT
    counterparty_id,
    nullif(counterparty_legal_name, '') AS counterparty_legal_name,
    legal_address_id,
    nullif(commercial_contact, '') AS commercial_contact,
    nullif(delivery_contact, '') AS delivery_contact
FROM counterparty
