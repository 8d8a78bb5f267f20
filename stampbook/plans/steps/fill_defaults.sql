SELECT transaction_id, item.* FROM line_items
