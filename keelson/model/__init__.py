"""Physics-based fuel model with learned corrections, including validation, explainability and inference."""
