"""Sources: landed tables, raw files and stored usage."""
