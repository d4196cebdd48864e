"""Model training and scoring jobs for the collected data."""
