"""Training, scoring and comparing the next-day direction models."""
