"""Multi-step plans that compose operators and write warehouse tables."""
