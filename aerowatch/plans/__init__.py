"""End-to-end jobs over a data folder, with their default parameters."""
