SELECT DISTINCT tag, plant, pot, kind FROM {{tag_catalog_load}} WHERE is_valid
