"""Next-day profit classification, account clustering and their evaluation metrics."""
