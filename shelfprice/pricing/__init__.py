"""Price recommendation, review, adjustment and publishing."""
