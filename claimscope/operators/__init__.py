"""DataFrame-in, DataFrame-out operators over the cleaned insurance tables,
text corpora and table specs."""
