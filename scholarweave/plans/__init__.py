"""Query plans: each job reads the tables of a dataset folder and returns a DataFrame."""
