"""Machine learning models that complement frequent itemsets and association rules."""
