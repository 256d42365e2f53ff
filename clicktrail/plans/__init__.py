"""Named jobs: each reads the source tables under a base folder and returns a DataFrame."""
