"""DataFrame -> DataFrame operators of the price research workflow."""
