"""DataFrame building blocks: joins and pivots, baskets and itemsets,
positions and splits, text and numeric features, estimators, the
squared-hinge SVM, evaluation aggregates and model parameter tables."""
