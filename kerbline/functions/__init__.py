"""Column expressions for number and timestamp parsing, date labels, geospatial calculations and error metrics."""
