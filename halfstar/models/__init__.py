"""Rating prediction models and utilities to fit, tune, evaluate and persist them."""
