"""Load vehicle sales through bronze and silver into a gold star schema, on Spark."""
