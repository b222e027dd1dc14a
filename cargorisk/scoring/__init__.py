"""Risk scoring of forecasts against the limits of each warehouse's cargo."""
