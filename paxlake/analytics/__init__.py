"""Analyses of the booking history: status changes, demand, journeys and customers."""
