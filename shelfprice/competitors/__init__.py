"""Competitor analysis: prices, price changes and their impact on our sales."""
