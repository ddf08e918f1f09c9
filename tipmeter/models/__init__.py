"""Training, scoring, persistence and diagnostics for the two-stage tip model."""
