"""Generic DataFrame operators with no weather- or cargo-specific logic."""
