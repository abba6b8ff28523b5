"""Training, tuning and scoring jobs for the rating models."""
