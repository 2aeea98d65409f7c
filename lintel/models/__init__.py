"""Training, selection, persistence and explanation of the price and property-type models."""
