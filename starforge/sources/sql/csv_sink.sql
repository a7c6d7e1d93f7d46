SELECT design_id, nullif(COLUMNS(* EXCLUDE (design_id)), '') FROM design
