"""Dashboard tables and reports over the staged transactions."""
