"""Machine learning models: named queries."""
