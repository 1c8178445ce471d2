"""DataFrame transformations that do not modify any warehouse table."""
