SELECT DISTINCT list_name, v.* FROM target_lists t JOIN visitors v ON v.npi_number = t.npi_number
