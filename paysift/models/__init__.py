"""Models trained on the behavioural features."""
