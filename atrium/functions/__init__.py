"""Column expressions for Wi-Fi scans, timestamps and coordinates."""
