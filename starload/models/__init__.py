"""Statistical models of prices, demand and dealers."""
