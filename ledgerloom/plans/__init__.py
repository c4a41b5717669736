"""Jobs: operators wired to the tables of a folder, with their parameters."""
