"""Models trained on the feedback log to replace manually tuned settings."""
