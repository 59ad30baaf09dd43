"""Data I/O: table schemas, raw deliveries, report files and versioned outputs."""
