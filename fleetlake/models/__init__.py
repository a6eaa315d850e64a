"""Models trained on the vehicle register and stored events."""
