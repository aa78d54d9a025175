"""Machine learning models and pattern mining on the order history."""
