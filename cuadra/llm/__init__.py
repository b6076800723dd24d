"""Training-data preparation: scoring, cleaning, mixing and encoding of text corpora."""
