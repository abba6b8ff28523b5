"""The eight standard tasks, each saved as a one-row summary, and the suite that runs them."""
