"""Training-data operators: preparing, cleaning and mixing text corpora."""
