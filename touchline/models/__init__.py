"""Ratings, team groups and models trained on the stored matches."""
