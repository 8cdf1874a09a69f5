"""DataFrame-to-DataFrame operators, grouped by the part of the site they serve."""
