"""I/O for tables, text deliveries, reports and shared scratch storage."""
