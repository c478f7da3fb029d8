"""Feature preparation, model fitting, evaluation and persistence on MLlib."""
