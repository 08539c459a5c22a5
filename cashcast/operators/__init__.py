"""DataFrame transforms of the forecast: each takes and returns DataFrames."""
