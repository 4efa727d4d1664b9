"""DataFrame transformations that implement the business logic. ``plans`` persists the results."""
