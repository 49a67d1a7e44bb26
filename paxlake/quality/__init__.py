"""Data quality checks for the booking feed and the stored layers."""
