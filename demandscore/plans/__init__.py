"""The demand model's jobs, composed from operators, functions and sources."""
