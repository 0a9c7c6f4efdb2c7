"""DataFrame operators that tolerate heavily skewed keys and values."""
