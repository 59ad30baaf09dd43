"""Machine learning models of demand and experiments to compare them."""
