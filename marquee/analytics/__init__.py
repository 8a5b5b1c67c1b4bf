"""DataFrame transformations that build reports on clicks, ratings and the catalog."""
