"""DataFrame -> DataFrame operators of the valuation data work."""
