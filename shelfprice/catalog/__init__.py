"""The product catalog: comparable items, price families and prices for new items."""
