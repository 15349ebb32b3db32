SELECT * EXCLUDE ("exclude") FROM flag_excluded_visitors WHERE "exclude" = 0
