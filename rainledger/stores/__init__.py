"""Tables that persist across runs and are updated in place."""
