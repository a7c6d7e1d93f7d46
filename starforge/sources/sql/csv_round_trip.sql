SELECT address_id, nullif(COLUMNS(* EXCLUDE (address_id)), '') FROM address
