"""Reports on the refined table, portfolios and prices, implemented as DataFrame transformations."""
