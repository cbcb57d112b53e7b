"""The NumPy steps that run inside a task, each on one bounded lot of texts."""
