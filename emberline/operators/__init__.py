"""DataFrame transformations and the machine learning algorithms built on them."""
