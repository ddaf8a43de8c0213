"""DataFrame transformations for panel construction, feature engineering, ordering and merging."""
