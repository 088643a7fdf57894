SELECT item_id, item_name FROM ${item_catalog} WHERE is_display
