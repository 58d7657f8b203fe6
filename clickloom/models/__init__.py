"""Models trained on event data to impute missing dimension values and describe behaviour."""
