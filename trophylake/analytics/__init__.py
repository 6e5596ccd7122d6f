"""Reports on achievements, players, the catalogue and prices, built from a landing zone or a warehouse."""
