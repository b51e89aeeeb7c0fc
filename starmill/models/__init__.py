"""Training, explanation, tracking and loading of the star-rating models."""
