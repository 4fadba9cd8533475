"""Schedule analyses covering aircraft rotations, airport congestion and passenger impact."""
