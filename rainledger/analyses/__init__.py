"""Weather analyses implemented as DataFrame transformations. Callers handle input and output."""
