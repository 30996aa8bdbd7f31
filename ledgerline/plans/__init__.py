"""Report, refresh, pipeline and model jobs composed from the operators."""
