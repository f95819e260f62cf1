"""DataFrame transformations for features, rules and reports, and the primitives that make them scale."""
