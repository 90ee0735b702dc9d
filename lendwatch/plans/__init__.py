"""Named jobs: each reads its tables from a base folder and returns its result DataFrame."""
