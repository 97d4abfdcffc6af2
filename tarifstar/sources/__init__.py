"""Storage and I/O: layer tables, arriving files and replies, staging, JDBC, catalog, tariff service."""
