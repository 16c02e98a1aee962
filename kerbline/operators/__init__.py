"""DataFrame transformations for analysing pings and daily delay series."""
