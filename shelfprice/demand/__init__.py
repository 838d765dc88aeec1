"""Demand: weekly sales, price elasticities, promotions and forecasts."""
