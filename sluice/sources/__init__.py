"""Sources: landed lines parsed as JSON, delimited text or plain text; JDBC tables."""
