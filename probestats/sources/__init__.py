"""Where data comes from and goes to: declared schemas, table and file readers, line parsing and writers."""
