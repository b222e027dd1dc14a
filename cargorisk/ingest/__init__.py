"""Parse weather service payloads and ad hoc CSV files into typed rows."""
