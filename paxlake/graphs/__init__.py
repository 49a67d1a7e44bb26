"""Graph analyses of customers and of the route network."""
