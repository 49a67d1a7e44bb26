"""Predictive models trained on the booking history."""
