"""Business logic for each feed, implemented as DataFrame transformations."""
