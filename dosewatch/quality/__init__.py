"""Data quality: rules, the validation log, the scorecard, and profiles of columns and readings."""
