"""Inventory hold and markdown rules, cannibalization guard, data quality, updates and history."""
