SELECT * FROM prepared_ticks ORDER BY entry_id LIMIT 10
