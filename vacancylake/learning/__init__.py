"""Models trained on historical extractions, each with persistence and holdout evaluation."""
