"""Statistical models trained on the forecast history."""
