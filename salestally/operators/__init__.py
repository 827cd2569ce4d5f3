"""DataFrame-to-DataFrame operators: baskets, points, series, requests, sketches, itemsets."""
