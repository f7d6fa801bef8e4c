"""DataFrame transformations for sentiment scoring and downstream analysis of the labels."""
