SELECT order_id, header_count FROM hcount WHERE header_count > 1
