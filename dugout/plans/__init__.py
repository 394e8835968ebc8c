"""Models and reports, each a DataFrame -> DataFrame function."""
