"""Feature tables for modelling and serving, with feature quality and stability metrics."""
