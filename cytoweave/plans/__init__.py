"""Multi-step analyses and the restartable batch jobs built from them."""
