"""Column expressions for timestamps, time zones, distances and value validation."""
