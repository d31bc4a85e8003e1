"""Rating predictors, their evaluation and tuning."""
