"""Reports that compare consumption, stock, allocations and forecasts across retailers."""
