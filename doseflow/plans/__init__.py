"""Jobs that write data: extraction, loads, merges and the denormalized dose table."""
