"""Market basket analysis: frequent itemsets, association rules and co-purchased products."""
