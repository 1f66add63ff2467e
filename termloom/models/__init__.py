"""Models trained on reviews and documents."""
