"""Analytics for e-commerce web sessions and their nested hits and products."""
