"""DataFrame transformations for analysing traffic, zones and borders."""
