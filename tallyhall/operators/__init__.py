"""DataFrame transformations that implement the business rules for election data."""
