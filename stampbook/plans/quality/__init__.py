"""Data quality checks to run on warehouse tables before their data is delivered downstream."""
