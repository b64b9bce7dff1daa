"""Column and SQL expressions shared by readers, reports and writers."""
